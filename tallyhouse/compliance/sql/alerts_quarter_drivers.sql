WITH quarters AS (
    SELECT generate_series(date_trunc('quarter', min(alert_date)), max(alert_date), INTERVAL 3 MONTH) AS starts,
        list(DISTINCT alert_type) AS types
    FROM alerts
), counted AS (
    SELECT quarter_start, cell.alert_type, count(alert_id) AS alert_count,
        lag(count(alert_id)) OVER (PARTITION BY cell.alert_type ORDER BY quarter_start) AS previous_count
    FROM (
        SELECT quarter_start, unnest(types) AS alert_type
        FROM (SELECT unnest(starts)::DATE AS quarter_start, types FROM quarters)
    ) cell
    LEFT JOIN alerts a ON a.alert_type = cell.alert_type AND date_trunc('quarter', alert_date) = quarter_start
    GROUP BY quarter_start, cell.alert_type
)
SELECT *, alert_count - previous_count AS count_change,
    if(previous_count IS NULL, NULL, rank() OVER (PARTITION BY quarter_start ORDER BY count_change DESC))::INT
        AS driver_rank
FROM counted
