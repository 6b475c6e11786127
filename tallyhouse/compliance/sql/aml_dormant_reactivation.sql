SELECT account_id, txn_date AS reactivation_date, customer_id,
    lag(txn_date) OVER (PARTITION BY account_id ORDER BY txn_date) AS previous_date,
    (txn_date - previous_date)::INT AS idle_days, count(*) AS txn_count, sum(abs(amount)) AS day_amount
FROM customer_movements GROUP BY account_id, customer_id, txn_date QUALIFY idle_days >= 90
