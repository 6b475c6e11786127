WITH assets AS (
    SELECT report_date,
        coalesce(sum(adjusted_value) FILTER (asset_class IN ('cash_central_bank', 'level_1_hqla')), 0) AS hqla_level1,
        coalesce(sum(adjusted_value) FILTER (asset_class = 'level_2a_hqla'), 0) AS hqla_level2a,
        coalesce(sum(adjusted_value) FILTER (asset_class = 'level_2b_hqla'), 0) AS hqla_level2b,
        sum(adjusted_value) AS total_hqla
    FROM {{liquidity_haircut}} GROUP BY report_date
), balances AS (
    SELECT report_date, opening_balance + coalesce(sum(amount), 0) AS balance
    FROM (SELECT unnest((SELECT list(report_date) FROM assets)) AS report_date, * FROM accounts) a
    LEFT JOIN movements m ON m.account_id = a.account_id AND txn_date <= report_date
    GROUP BY report_date, a.account_id, opening_balance
), due AS (
    SELECT report_date, sum(principal_amount) FILTER (direction = 'borrow') AS borrowed,
        sum(principal_amount) FILTER (direction = 'lend') AS lent
    FROM assets JOIN treasury_records ON record_type = 'interbank' AND record_date <= report_date
    WHERE record_date + term_days - report_date BETWEEN 1 AND 30 GROUP BY report_date
), flows AS (
    SELECT assets.*, round(0.1 * coalesce(deposits, 0) + coalesce(borrowed, 0), 2) AS total_outflows,
        coalesce(lent, 0) AS total_inflows, total_outflows - total_inflows AS net_outflows
    FROM assets LEFT JOIN due USING (report_date)
    LEFT JOIN (SELECT report_date, sum(greatest(balance, 0)) AS deposits FROM balances GROUP BY ALL) USING (report_date)
)
SELECT *,
    CASE WHEN net_outflows > 0
        THEN ((200000000 * total_hqla + sign(total_hqla) * 100 * net_outflows)::HUGEINT
            // (200 * net_outflows)::HUGEINT)::DECIMAL(24, 0) * 0.0001
        ELSE 999
    END AS lcr_ratio,
    lcr_ratio >= 100 AS is_compliant
FROM flows
