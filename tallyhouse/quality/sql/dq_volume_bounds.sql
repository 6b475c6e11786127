WITH records (source, feed, id) AS (
    SELECT 'own', 'accounts', account_id FROM accounts
    UNION SELECT 'own', 'transactions', txn_id FROM bank_transactions
    UNION SELECT 'own', 'gl_entries', entry_id FROM gl_entries
    UNION SELECT 'own', 'aml_alerts', alert_id FROM aml_alerts
    UNION SELECT 'crm', record_type, record_id FROM crm_records
    UNION SELECT 'risk', record_type, record_id FROM risk_records
    UNION SELECT 'payments', record_type, payment_id FROM payments
)
SELECT feed, count(id) AS row_count,
    floor(fewest * 0.02 * (SELECT count(*) FROM customers))::BIGINT AS min_rows,
    floor(most * 0.02 * (SELECT count(*) FROM customers))::BIGINT AS max_rows,
    count(id) BETWEEN floor(fewest * 0.02 * (SELECT count(*) FROM customers))
        AND most * 0.02 * (SELECT count(*) FROM customers) AS passed
FROM (
    VALUES ('own', 'accounts', 75, 95), ('own', 'transactions', 2500, 3500), ('own', 'gl_entries', 500, 1500),
        ('own', 'aml_alerts', 3, 7), ('crm', 'contact', 49, 51), ('crm', 'interaction', 150, 250),
        ('crm', 'complaint', 1.5, 3), ('crm', 'consent', 200, 400), ('risk', 'credit_score', 49, 51),
        ('risk', 'assessment', 49, 51), ('risk', 'screening', 49, 51), ('risk', 'application', 10, 20),
        ('risk', 'aml_case', 0.03, 0.8), ('payments', 'instruction', 200, 700), ('payments', 'receipt', 200, 700)
) thousands (source, feed, fewest, most)
LEFT JOIN records USING (source, feed) GROUP BY feed, fewest, most
