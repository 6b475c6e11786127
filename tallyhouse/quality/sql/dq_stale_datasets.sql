WITH candidates (origin, name, last_refresh) AS (
    SELECT 'catalog', name, last_modified FROM datasets
    UNION ALL SELECT 'feed', 'bank_customers', max(ingested_at) FROM bank_customers
    UNION ALL SELECT 'feed', 'bank_accounts', max(ingested_at) FROM bank_accounts
    UNION ALL SELECT 'feed', 'bank_transactions', max(ingested_at) FROM bank_transactions
    UNION ALL SELECT 'feed', 'gl_entries', max(ingested_at) FROM gl_entries
    UNION ALL SELECT 'feed', 'aml_alerts', max(ingested_at) FROM aml_alerts
    UNION ALL SELECT 'feed', 'payments', max(ingested_at) FROM payments
    UNION ALL SELECT 'feed', 'risk_records.' || record_type, max(ingested_at) FROM risk_records GROUP BY record_type
    UNION ALL SELECT 'feed', 'crm_records.' || record_type, max(ingested_at) FROM crm_records GROUP BY record_type
    UNION ALL SELECT 'feed', 'treasury_records.' || record_type, max(ingested_at)
        FROM treasury_records GROUP BY record_type
)
SELECT *, epoch(TIMESTAMP '2025-01-01 03:30:00' - last_refresh) / 3600 AS age_hours,
    CASE WHEN age_hours IS NULL THEN 'unknown' WHEN age_hours > 168 THEN 'over_7_days' ELSE 'over_24_hours' END
        AS staleness
FROM candidates WHERE age_hours IS NULL OR age_hours > 24
