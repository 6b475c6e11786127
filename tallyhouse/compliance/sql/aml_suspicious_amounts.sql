WITH raised AS (SELECT *, date_trunc('month', alert_date)::DATE AS report_month FROM alerts),
linked AS (
    SELECT DISTINCT report_month, customer_id, txn_id, amount
    FROM raised JOIN customer_movements USING (customer_id) WHERE abs(txn_date - alert_date::DATE) <= 3
)
SELECT report_month, customer_id, alert_count, count(txn_id) AS txn_count,
    coalesce(sum(abs(amount)), 0) AS suspicious_amount
FROM (SELECT report_month, customer_id, count(*) AS alert_count FROM raised GROUP BY ALL)
LEFT JOIN linked USING (report_month, customer_id) GROUP BY ALL
