SELECT entry_date AS report_date, account_code AS gl_account_code,
    coalesce(sum(net) FILTER (NOT is_late), 0) AS first_amount, count(*) FILTER (is_late) AS late_lines,
    sum(net) FILTER (is_late) AS late_amount, sum(net) AS restated_amount,
    max(ingested_at) FILTER (is_late) AS last_arrival
FROM (SELECT *, ingested_at > entry_date + INTERVAL 28 HOUR AS is_late FROM ledger) JOIN chart USING (account_code)
WHERE category IN ('revenue', 'expense')
GROUP BY ALL HAVING late_lines > 0
