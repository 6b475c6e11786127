WITH valid AS (
    SELECT *, CASE WHEN risk_level IN ('low', 'medium', 'high') THEN risk_level ELSE 'unrated' END AS level,
        list_position(['high', 'unrated', 'medium', 'low'], level) AS place
    FROM customer_residences LEFT JOIN countries USING (country_id)
    WHERE valid_from <= DATE '2024-12-31' AND (valid_to IS NULL OR valid_to > DATE '2024-12-31')
)
SELECT customer_id, count(DISTINCT country_id) AS country_count, arg_min(level, place) AS residence_risk,
    first(country_code ORDER BY place, country_code NULLS LAST) AS riskiest_country
FROM valid GROUP BY customer_id
