SELECT record_date AS report_date, asset_class, haircut_pct, count(*) AS holdings,
    coalesce(sum(nominal_value), 0) AS nominal_value, coalesce(sum(market_value), 0) AS market_value,
    coalesce(sum(round(market_value::DECIMAL(24, 2) * (100 - haircut_pct) * 0.01, 2)), 0) AS adjusted_value
FROM (
    SELECT *, CASE asset_class WHEN 'level_2a_hqla' THEN 15 WHEN 'level_2b_hqla' THEN 50 ELSE 0 END::DECIMAL(5, 2)
        AS haircut_pct
    FROM treasury_records WHERE record_type = 'liquidity'
)
GROUP BY record_date, asset_class, haircut_pct
