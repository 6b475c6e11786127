SELECT 'kyc_status' AS rule, customer_id AS source_id, kyc_status AS bad_value FROM customers
    WHERE kyc_status NOT IN ('pending', 'verified', 'enhanced_due_diligence', 'expired', 'failed')
UNION ALL SELECT 'risk_rating', customer_id, risk_rating FROM customers
    WHERE risk_rating NOT IN ('low', 'standard', 'medium', 'high', 'pep', 'sanctioned')
UNION ALL SELECT 'account_status', account_id, status FROM accounts
    WHERE status NOT IN ('active', 'dormant', 'frozen', 'closed', 'in_arrears', 'default')
UNION ALL SELECT 'sort_code', account_id, sort_code FROM accounts WHERE NOT regexp_full_match(sort_code, '[0-9]{6}')
UNION ALL SELECT 'score_value', record_id, score_value::TEXT FROM risk_records
    WHERE record_type = 'credit_score' AND score_value NOT BETWEEN 0 AND 999
UNION ALL SELECT 'risk_score', alert_id, risk_score::TEXT FROM alerts WHERE risk_score NOT BETWEEN 0 AND 100
UNION ALL SELECT 'debit_or_credit', entry_id, debit_amount || '/' || credit_amount FROM ledger
    WHERE least(debit_amount, credit_amount) <> 0 OR greatest(debit_amount, credit_amount) = 0
