SELECT txn_id, strftime(txn_date, '%Y%m%d')::INT AS date_key, customer_id, account_id, product_code, txn_date,
    txn_timestamp, amount, abs(amount) AS amount_abs, amount > 0 AS is_credit,
    t.currency, txn_type, channel, t.status, counterparty_name
FROM transactions t JOIN accounts USING (account_id) JOIN products USING (product_id) JOIN customers USING (customer_id)
