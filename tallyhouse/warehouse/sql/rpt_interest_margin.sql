-- Worked in whole pence and basis points, so that each division is rounded exactly once.
WITH sums AS (
    SELECT date_trunc('month', balance_date)::DATE AS report_month, product_id, code AS product_code,
        (coalesce(interest_rate, 0) * 10000)::HUGEINT AS points, day(last_day(balance_date)) AS days,
        count(*) AS account_days, sum((greatest(-ledger_balance, 0) * 100)::HUGEINT) AS lent,
        sum((greatest(ledger_balance, 0) * 100)::HUGEINT) AS deposited
    FROM {{fact_daily_balances}} JOIN accounts USING (account_id)
    JOIN reference_data ON ref_type = 'product' AND ref_id = product_id
    GROUP BY ALL
)
SELECT report_month, product_id, product_code, account_days,
    ((2 * (lent + deposited) + days) // (2 * days))::DECIMAL(16, 0) * 0.01 AS avg_book_balance,
    ((lent * points + 1825000) // 3650000)::DECIMAL(16, 0) * 0.01 AS total_interest_income,
    ((deposited * points + 1825000) // 3650000)::DECIMAL(16, 0) * 0.01 AS total_interest_expense,
    (sign(lent - deposited) * ((200 * abs(lent - deposited) * points + lent + deposited)
        // nullif(2 * (lent + deposited), 0)))::DECIMAL(8, 0) * 0.0001 AS net_interest_margin
FROM sums
