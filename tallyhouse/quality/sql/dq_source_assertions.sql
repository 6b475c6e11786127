WITH deliveries (assertion_no, last_delivery, severity) AS (
    SELECT 6, max(ingested_at), NULL FROM customers
    UNION ALL SELECT 7, max(ingested_at), 'HIGH' FROM risk_records WHERE record_type = 'credit_score'
    UNION ALL SELECT 8, max(ingested_at), 'HIGH' FROM risk_records WHERE record_type = 'assessment'
    UNION ALL SELECT 9, max(ingested_at), 'CRITICAL' FROM aml_alerts
), measured (assertion_no, actual, threshold, severity) AS (
    SELECT assertion_no, epoch(TIMESTAMP '2025-01-01 03:30:00' - last_delivery) / 3600, 24, severity FROM deliveries
    UNION ALL SELECT 1, count(*), 0, NULL FROM transactions WHERE account_id IS NULL
    UNION ALL SELECT 2, count(*), 0, NULL FROM accounts WHERE NOT regexp_full_match(sort_code, '[0-9]{6}')
    UNION ALL SELECT 3, count(*), 0, 'WARNING'
        FROM (SELECT unnest(addresses) AS entry FROM customers) WHERE entry.postcode IS NULL
    UNION ALL SELECT 4, count(*), 0, 'WARNING' FROM transactions WHERE amount = 0
    UNION ALL SELECT 5, count(*), 0, 'CRITICAL' FROM {{gl_imbalances}} WHERE level = 'batch'
    UNION ALL SELECT 10, count(*), 0, 'HIGH' FROM accounts ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 12, count(*), 0, NULL FROM {{review_schedule}} WHERE last_screening_date IS NULL
    UNION ALL SELECT 13, (20000 * (count(*) - count(email)) + count(*)) // nullif(2 * count(*), 0) / 100, 5, NULL
        FROM customers
)
SELECT assertion_no, actual, threshold::DOUBLE AS threshold, if(actual <= threshold, 'PASS', 'FAIL') AS status, severity
FROM measured
