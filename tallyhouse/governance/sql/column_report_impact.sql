WITH holdings AS (
    SELECT DISTINCT holder, described.name AS column_name
    FROM (SELECT name AS holder, unnest(dataset_columns) AS described FROM datasets) WHERE described.name IS NOT NULL
), reach AS (
    SELECT upstream AS holder, downstream AS report, depth FROM {{lineage_closure}}
    UNION SELECT name, name, 0 FROM datasets
)
SELECT column_name, report, count(*) AS holder_count, min(depth) AS min_depth,
    first(holder ORDER BY depth, holder) AS nearest_holder,
    list_sort(list(DISTINCT split_part(holder, '.', 1))) AS systems
FROM holdings JOIN reach USING (holder) WHERE starts_with(report, 'warehouse_reporting.') GROUP BY ALL
