SELECT *,
    coalesce((SELECT list_sort(list_distinct(list(schedule))) FROM lineage WHERE downstream = report), []) AS schedules,
    (SELECT min(sla) FROM lineage WHERE downstream = report) AS earliest_sla,
    report IN (SELECT name FROM datasets WHERE list_contains(tags, 'Regulatory')) AS is_regulatory
FROM (
    SELECT downstream AS report, count(*) AS source_count, min(depth) AS min_depth
    FROM {{lineage_closure}} WHERE is_report AND starts_with(upstream, 'risk.') GROUP BY downstream
)
