WITH rates AS (
    FROM (SELECT code, unnest(rates, recursive := true) FROM reference_data WHERE ref_type = 'currency')
    WHERE spot_rate > 0 AND code <> 'GBP'
), rated AS (
    SELECT DISTINCT ON (payment_id) payment_id, currency, amount, rate_date,
        if(currency = 'GBP', 1, r.spot_rate)::DECIMAL(12, 6) AS spot_rate
    FROM payments LEFT JOIN rates r ON code = currency AND rate_date <= payment_ts::DATE
    ORDER BY rate_date DESC, r.spot_rate DESC
)
SELECT *, ((200000000 * amount::DECIMAL(30, 2) + sign(amount) * 1000000 * spot_rate::DECIMAL(24, 6))::HUGEINT
    // (2000000 * spot_rate::DECIMAL(24, 6))::HUGEINT)::BIGINT * 0.01 AS gbp_amount
FROM rated
