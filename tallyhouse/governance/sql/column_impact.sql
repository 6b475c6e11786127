WITH holders AS (
    SELECT name FROM datasets WHERE list_contains([entry.name FOR entry IN dataset_columns], 'sort_code')
), feeds AS (SELECT DISTINCT upstream, downstream FROM lineage WHERE upstream <> downstream)
SELECT h.name AS dataset,
    coalesce((SELECT list(downstream ORDER BY downstream) FROM feeds WHERE upstream = h.name), []) AS consumers,
    (SELECT count(*) FROM feeds WHERE upstream = h.name AND downstream IN (FROM holders)) AS consumers_with_column,
    coalesce((
        SELECT list_sort(list(DISTINCT concept)) FROM {{concept_to_tables}} m
        WHERE m.dataset = h.name AND list_contains(mapped_columns, 'sort_code')
    ), []) AS concepts
FROM holders h
