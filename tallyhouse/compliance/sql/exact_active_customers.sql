WITH activity AS (SELECT coalesce(channel, 'unknown') AS channel, txn_date, customer_id FROM customer_movements),
days AS (
    SELECT channel, txn_date, count(*) AS txn_count, count(DISTINCT customer_id) AS customers_1d
    FROM activity GROUP BY ALL
)
SELECT d.*, count(DISTINCT customer_id) AS customers_30d
FROM days d JOIN activity a ON a.channel = d.channel AND d.txn_date - a.txn_date BETWEEN 0 AND 29
GROUP BY ALL
