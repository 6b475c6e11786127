WITH complaints AS (
    SELECT *, coalesce(resolution_date <= DATE '2024-12-31', false) AS is_resolved,
        if(is_resolved, resolution_date, DATE '2024-12-31') - record_ts::DATE AS days_open
    FROM crm WHERE record_type = 'complaint' AND record_ts < TIMESTAMP '2025-01-01'
)
SELECT date_trunc('month', record_ts)::DATE AS report_month, category, count(*) AS complaints,
    count(*) FILTER (is_resolved) AS resolved, count(*) FILTER (days_open > 56) AS past_deadline,
    avg(days_open) FILTER (is_resolved) AS avg_resolution_days,
    coalesce(sum(compensation_amount) FILTER (is_resolved), 0) AS compensation
FROM complaints GROUP BY ALL
