WITH sources AS (
    SELECT name, last_modified, coalesce(last_modified < TIMESTAMP '2024-12-25 03:30:00', false) AS is_stale,
        (SELECT count(*) FROM catalog_entries a
            WHERE a.entry_type = 'assertion' AND a.status = 'FAIL' AND a.dataset = d.name)
            AS failing_assertions
    FROM datasets d
)
SELECT downstream AS report, upstream AS source, depth, last_modified, is_stale, failing_assertions
FROM {{lineage_closure}} JOIN sources ON name = upstream
WHERE is_report AND (is_stale OR failing_assertions > 0)
