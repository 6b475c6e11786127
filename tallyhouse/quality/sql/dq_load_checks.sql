WITH sizes (table_name, row_count) AS (
    SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'accounts', count(*) FROM accounts
    UNION ALL SELECT 'transactions', count(*) FROM transactions
    UNION ALL SELECT 'ledger_lines', count(*) FROM ledger
    UNION ALL SELECT 'credit_scores', count(*) FROM risk_records WHERE record_type = 'credit_score'
    UNION ALL SELECT 'alerts', count(*) FROM alerts
), totals (table_name, measure, total) AS (
    SELECT 'accounts', 'opening_balance', sum(opening_balance) FROM accounts
    UNION ALL SELECT 'transactions', 'amount', sum(amount) FROM transactions
    UNION ALL SELECT 'ledger_lines', 'debit_amount', sum(debit_amount) FROM ledger
    UNION ALL SELECT 'ledger_lines', 'credit_amount', sum(credit_amount) FROM ledger
    UNION ALL SELECT 'alerts', 'trigger_amount', sum(trigger_amount) FROM alerts
), declared (table_name, rule) AS (
    VALUES ('customers', 'kyc_status'), ('customers', 'risk_rating'), ('accounts', 'account_status'),
        ('accounts', 'sort_code'), ('credit_scores', 'score_value'), ('alerts', 'risk_score'),
        ('ledger_lines', 'debit_or_credit')
), broken (table_name, rule, row_count) AS (
    SELECT table_name, rule, count(source_id)
    FROM declared LEFT JOIN {{dq_constraint_violations}} USING (rule) GROUP BY ALL
    UNION ALL SELECT 'transactions', 'nonzero_amount', count(*) FROM transactions WHERE amount = 0
    UNION ALL SELECT 'transactions', 'txn_status', count(*) FROM transactions
    WHERE status NOT IN ('pending', 'completed', 'failed', 'reversed', 'disputed')
    UNION ALL SELECT 'transactions', 'txn_type', count(*) FROM transactions WHERE txn_type NOT IN (
        'direct_debit', 'standing_order', 'faster_payment', 'bacs', 'chaps', 'card_payment', 'atm_withdrawal',
        'interest', 'fee', 'transfer_in', 'transfer_out', 'salary', 'loan_repayment', 'mortgage_payment')
)
SELECT table_name, 'row_count' AS measure, row_count::DECIMAL(28, 2) AS value, true AS passed FROM sizes
UNION ALL SELECT table_name, measure, coalesce(total, 0), true FROM totals
UNION ALL SELECT table_name, rule, b.row_count, 100 * b.row_count <= 2 * s.row_count
FROM broken b JOIN sizes s USING (table_name)
