WITH deals AS (
    SELECT record_id, direction, principal_amount, record_date + 2 AS settlement_date,
        record_date + term_days AS maturity_date,
        CASE WHEN term_days IS NOT NULL THEN greatest(least(maturity_date, DATE '2024-12-31') - settlement_date, 0)
            END::INT AS accrued_days,
        (100000000 * principal_amount::DECIMAL(30, 2) * interest_rate)::HUGEINT * accrued_days AS scaled
    FROM treasury_records WHERE record_type = 'interbank'
)
SELECT * EXCLUDE (scaled), ((scaled + sign(scaled) * 182500000) // 365000000)::BIGINT * 0.01 AS accrued_interest
FROM deals
