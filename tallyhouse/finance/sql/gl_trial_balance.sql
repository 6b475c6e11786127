SELECT CASE grouping(period_end_date, account_type) WHEN 0 THEN 'detail' WHEN 1 THEN 'period' ELSE 'total' END AS level,
    period_end_date, account_type, count(*) AS line_count,
    sum(debit_amount) AS total_debits, sum(credit_amount) AS total_credits, sum(net) AS net_amount
FROM (
    SELECT *, last_day(entry_date) AS period_end_date, coalesce(category, 'unknown') AS account_type
    FROM ledger LEFT JOIN chart USING (account_code)
)
GROUP BY ROLLUP (period_end_date, account_type) HAVING line_count > 0
