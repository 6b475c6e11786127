SELECT customer_id, txn_date AS activity_date, count(*) AS txn_count,
    sum(greatest(amount, 0)) AS credit_total, sum(greatest(-amount, 0)) AS debit_total,
    txn_date <= DATE '2024-10-31' AS in_learning_period
FROM customer_movements SEMI JOIN customers USING (customer_id) GROUP BY ALL
