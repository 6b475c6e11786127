SELECT DISTINCT ON (c.txn_id) c.txn_id AS credit_txn_id, customer_id, c.txn_timestamp AS credit_timestamp,
    c.amount AS credit_amount, d.txn_id AS debit_txn_id, d.txn_timestamp AS debit_timestamp, -d.amount AS debit_amount
FROM customer_movements c JOIN customer_movements d USING (customer_id)
WHERE c.amount >= 5000 AND d.amount < 0 AND -d.amount BETWEEN 0.9 * c.amount AND c.amount
    AND d.txn_timestamp > c.txn_timestamp AND d.txn_timestamp <= c.txn_timestamp + INTERVAL 72 HOUR
ORDER BY d.txn_timestamp, d.txn_id
