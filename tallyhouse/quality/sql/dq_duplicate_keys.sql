WITH keys (check_name, key_value, row_count, distinct_rows) AS (
    SELECT 'txn_id', txn_id::TEXT, count(*), count(DISTINCT r) FROM bank_transactions r GROUP BY txn_id
    UNION ALL SELECT 'entry_id', entry_id::TEXT, count(*), count(DISTINCT r) FROM gl_entries r GROUP BY entry_id
    UNION ALL SELECT 'payment_reference', reference, count(*), count(DISTINCT r) FROM payments r GROUP BY reference
    UNION ALL SELECT 'account_number', sort_code || '/' || account_number AS number, count(*), count(DISTINCT r)
        FROM accounts r GROUP BY number
    UNION ALL SELECT 'current_score', customer_id::TEXT, count(*), count(DISTINCT r)
        FROM risk_records r WHERE record_type = 'credit_score' AND is_current GROUP BY customer_id
)
SELECT *, distinct_rows > 1 AS is_conflict FROM keys WHERE row_count > 1 AND key_value IS NOT NULL
