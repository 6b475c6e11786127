WITH holders AS (
    SELECT name, coalesce(list_contains(tags, 'PII'), false) AS is_tagged,
        coalesce([entry.name FOR entry IN dataset_columns IF list_contains(entry.tags, 'PII')], []) AS tagged
    FROM datasets WHERE is_tagged OR len(tagged) > 0
), reached AS (
    SELECT name AS dataset, 0 AS depth, name AS nearest_holder FROM holders
    UNION ALL SELECT downstream, depth, upstream FROM {{lineage_closure}} JOIN holders ON name = upstream
)
SELECT DISTINCT ON (dataset) reached.*, coalesce(is_tagged, false) AS is_tagged,
    coalesce(list_sort(list_distinct(tagged)), []) AS pii_columns
FROM reached LEFT JOIN holders ON name = dataset ORDER BY depth, nearest_holder
