WITH days AS (
    SELECT unnest(generate_series(DATE '2024-07-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS report_date
), moved AS (
    SELECT account_id, txn_date, sum(sum(amount)) OVER (PARTITION BY account_id ORDER BY txn_date) AS so_far
    FROM movements GROUP BY account_id, txn_date
), positions AS (
    SELECT report_date, coalesce(customer_type, '') AS owner, opening_balance + coalesce(so_far, 0) AS balance,
        if(status = 'active' AND opened_date <= report_date,
            greatest(coalesce(credit_limit, 0) + coalesce(overdraft_limit, 0) + least(balance, 0), 0), 0) AS undrawn
    FROM (FROM accounts, days) a
    ASOF LEFT JOIN moved m ON m.account_id = a.account_id AND a.report_date >= m.txn_date
    LEFT JOIN customers USING (customer_id)
), held AS (
    SELECT report_date, sum(balance) FILTER (balance > 0 AND owner = 'personal') AS retail,
        sum(balance) FILTER (balance > 0 AND owner = 'business') AS wholesale,
        sum(balance) FILTER (balance > 0 AND owner NOT IN ('personal', 'business')) AS other, sum(undrawn) AS undrawn
    FROM positions GROUP BY ALL
), due AS (
    SELECT report_date, sum(principal_amount) FILTER (direction = 'borrow') AS borrowed,
        sum(principal_amount) FILTER (direction = 'lend') AS lent
    FROM days JOIN treasury_records ON record_type = 'interbank' AND record_date <= report_date
        AND record_date + term_days - report_date BETWEEN 1 AND 30
    GROUP BY ALL
)
SELECT report_date, round(coalesce(retail, 0) * 0.1, 2) AS retail_deposits_outflow,
    round(coalesce(wholesale, 0) * 0.1, 2) + coalesce(borrowed, 0) AS wholesale_funding_outflow,
    round(coalesce(undrawn, 0) * 0.05, 2) AS committed_facilities_outflow,
    round(coalesce(other, 0) * 0.1, 2) AS other_outflows,
    retail_deposits_outflow + wholesale_funding_outflow + committed_facilities_outflow + other_outflows
        AS total_outflows,
    coalesce(lent, 0) AS wholesale_inflows, total_outflows - wholesale_inflows AS net_outflows
FROM days LEFT JOIN held USING (report_date) LEFT JOIN due USING (report_date)
