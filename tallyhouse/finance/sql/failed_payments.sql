WITH instructions AS (
    SELECT * REPLACE (coalesce(failure_reason, 'unknown') AS failure_reason),
        count(*) OVER (PARTITION BY scheme_id, currency) AS attempts
    FROM payments WHERE record_type = 'instruction'
)
SELECT scheme_id, currency, failure_reason, scheme_code, count(*) AS failure_count, sum(amount) AS original_amount,
    count(*) FILTER (resolution_status = 'unresolved' OR resolution_status IS NULL) AS unresolved_count,
    100 * count(*) / max(attempts) AS failure_pct
FROM instructions LEFT JOIN schemes USING (scheme_id) WHERE status = 'rejected' GROUP BY ALL
