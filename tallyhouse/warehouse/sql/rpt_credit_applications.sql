WITH bands (score_band, low, high) AS (
    VALUES ('very_poor', 0, 299), ('poor', 300, 499), ('fair', 500, 649), ('good', 650, 799), ('excellent', 800, 999)
),
decisions AS (
    SELECT date_trunc('month', record_date)::DATE AS report_month, product_id, score_band, product_category,
        count(*) AS applications, count(*) FILTER (status = 'approved') AS approved,
        count(*) FILTER (status = 'declined') AS declined, coalesce(sum(r.requested_amount), 0) AS requested_amount,
        coalesce(sum(r.requested_amount) FILTER (status = 'approved'), 0) AS approved_amount
    FROM risk_records r LEFT JOIN products USING (product_id) LEFT JOIN bands ON score_value BETWEEN low AND high
    WHERE record_type = 'application'
    GROUP BY ALL
)
SELECT *, approved * 100::DOUBLE / nullif(approved + declined, 0) AS approval_pct FROM decisions
