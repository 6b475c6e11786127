SELECT txn_id,
    CASE
        WHEN a.account_id IS NULL THEN 'no_account'
        WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'no_product'
        WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'no_customer'
    END AS reason,
    t.account_id, customer_id, txn_date, amount
FROM transactions t LEFT JOIN accounts a ON a.account_id = t.account_id
WHERE txn_id NOT IN (SELECT txn_id FROM {{fact_transactions}})
