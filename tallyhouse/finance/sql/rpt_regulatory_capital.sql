-- Division is done on whole numbers: equity and assets in pence, weighted assets in millionths of a pound.
WITH totals AS (
    SELECT report_date,
        coalesce(sum(-net) FILTER (category = 'equity'), 0)::DECIMAL(24, 2) AS cet1,
        (100 * coalesce(sum(-net) FILTER (category = 'equity'), 0))::HUGEINT AS equity,
        (100 * coalesce(sum(net) FILTER (category = 'asset'), 0))::HUGEINT AS assets,
        (10000 * coalesce(sum(net::DECIMAL(24, 2) * coalesce(risk_weight, 100))
            FILTER (category = 'asset'), 0))::HUGEINT AS weighted
    FROM (SELECT make_date(2024, month, 28) AS report_date FROM range(7, 13) months (month))
    LEFT JOIN (FROM ledger JOIN chart USING (account_code)) ON entry_date <= report_date
    GROUP BY report_date
)
SELECT report_date, cet1 AS cet1_capital, round(cet1 * 0.05, 2) AS at1_capital, round(cet1 * 0.1, 2) AS tier2_capital,
    round(cet1 * 1.15, 2) AS total_capital,
    ((weighted + sign(weighted) * 5000) // 10000)::BIGINT * 0.01 AS rwa_credit,
    ((weighted + sign(weighted) * 85000) // 170000)::BIGINT * 0.01 AS rwa_market,
    ((weighted + sign(weighted) * 42500) // 85000)::BIGINT * 0.01 AS rwa_operational,
    ((weighted + sign(weighted) * 4250) // 8500)::BIGINT * 0.01 AS total_rwa,
    CASE WHEN weighted > 0 THEN ((17000000000 * equity + sign(equity) * weighted) // (2 * weighted))::BIGINT * 0.0001
        END AS cet1_ratio,
    CASE WHEN weighted > 0 THEN ((19550000000 * equity + sign(equity) * weighted) // (2 * weighted))::BIGINT * 0.0001
        END AS total_capital_ratio,
    CASE WHEN assets > 0 THEN ((2100000 * equity + sign(equity) * assets) // (2 * assets))::BIGINT * 0.0001
        END AS leverage_ratio,
    weighted > 0 AND 8500000 * equity >= 45 * weighted AND 977500 * equity >= 8 * weighted AS is_compliant
FROM totals
