WITH staged (stg_table, source_id, source_system, fields) AS (
    SELECT 'stg_customers', customer_id, 'core_banking', [full_name, kyc_status, risk_rating] FROM customers
    UNION ALL SELECT 'stg_accounts', account_id, 'core_banking', [status, credit_limit::TEXT] FROM accounts
    UNION ALL SELECT 'stg_transactions', txn_id, 'core_banking', [amount::TEXT, status] FROM transactions
    UNION ALL SELECT 'stg_contacts', record_id, 'crm', [contact_name] FROM crm WHERE record_type = 'contact'
    UNION ALL SELECT 'stg_interactions', record_id, 'crm', [left(resolved::TEXT, 1)]
        FROM crm WHERE record_type = 'interaction'
    UNION ALL SELECT 'stg_credit_scores', record_id, 'risk_engine', [score_value::TEXT]
        FROM risk_records WHERE record_type = 'credit_score'
    UNION ALL SELECT 'stg_risk_assessments', record_id, 'risk_engine', [overall_risk]
        FROM risk_records WHERE record_type = 'assessment'
    UNION ALL SELECT 'stg_aml_alerts', alert_id, 'risk_engine', [status] FROM alerts
    UNION ALL SELECT 'stg_gl_entries', entry_id, 'gl', [debit_amount::TEXT, credit_amount::TEXT] FROM ledger
)
SELECT stg_table, source_id, source_system, 'BATCH-20250101-001' AS batch_id,
    md5('(' || source_id || ',' || array_to_string([
        CASE
            WHEN field IS NULL THEN ''
            WHEN field = '' OR regexp_matches(field, '[[:space:],()"\\]')
                THEN '"' || replace(replace(field, '\', '\\'), '"', '""') || '"'
            ELSE field
        END FOR field IN fields
    ], ',') || ')') AS record_hash
FROM staged
