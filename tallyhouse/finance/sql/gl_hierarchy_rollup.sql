WITH posted AS (
    SELECT 'gl_account' AS ref_type, account_code AS code, * FROM ledger
    UNION ALL SELECT 'cost_centre', cost_centre_code, * FROM ledger
)
SELECT ref_type AS tree, ancestor AS code, last_day(entry_date) AS period_end_date, name,
    sum(debit_amount) AS total_debits, sum(credit_amount) AS total_credits, sum(if(depth = 0, net, 0)) AS own_net,
    sum(sum(net)) OVER (PARTITION BY ref_type, ancestor ORDER BY period_end_date) AS closing_balance
FROM posted JOIN {{code_ancestors}} USING (ref_type, code)
GROUP BY ref_type, ancestor, period_end_date, name
