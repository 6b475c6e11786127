WITH at_year_end AS (
    SELECT * REPLACE (if(status = 'settled' AND settlement_date > DATE '2024-12-31', 'processing', status) AS status)
    FROM payments
)
SELECT scheme_id, date_trunc('month', payment_ts)::DATE AS report_month, code AS scheme_code,
    count(*) AS instructions, count(*) FILTER (status = 'settled') AS settled,
    avg(settlement_date - payment_ts::DATE) FILTER (status = 'settled') AS avg_days_to_settle,
    (max(settlement_date - payment_ts::DATE) FILTER (status = 'settled'))::INT AS max_days_to_settle,
    count(*) FILTER (status IN ('pending', 'processing') AND payment_ts < TIMESTAMP '2024-12-28') AS stuck,
    count(*) FILTER (currency = 'GBP' AND amount > max_amount) AS over_limit
FROM at_year_end LEFT JOIN reference_data ON ref_type = 'scheme' AND ref_id = scheme_id
WHERE record_type = 'instruction' AND payment_ts < TIMESTAMP '2025-01-01'
GROUP BY ALL
