WITH months AS (
    SELECT last_day(entry_date) AS period_end_date, account_code, cost_centre_code,
        sum(debit_amount) AS period_debits, sum(credit_amount) AS period_credits
    FROM ledger GROUP BY ALL
)
SELECT period_end_date, account_code, cost_centre_code,
    coalesce(sum(period_debits - period_credits) OVER (
        PARTITION BY account_code, cost_centre_code ORDER BY period_end_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS opening_balance,
    period_debits, period_credits, opening_balance + period_debits - period_credits AS closing_balance,
        'GBP' AS currency
FROM months
