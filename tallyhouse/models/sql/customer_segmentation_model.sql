SELECT customer_id, count(DISTINCT account_id) AS account_count, count(txn_id) AS txn_count,
    sum(greatest(amount, 0)) AS credit_total, sum(greatest(-amount, 0)) AS debit_total
FROM customers LEFT JOIN accounts USING (customer_id) LEFT JOIN movements USING (account_id)
WHERE is_active GROUP BY customer_id
