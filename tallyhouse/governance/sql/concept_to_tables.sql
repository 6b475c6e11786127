WITH mapped AS (
    SELECT m.subj AS mapping, list_sort(list(DISTINCT c.obj)) AS names
    FROM triples m JOIN triples c ON c.subj = m.obj
    WHERE m.pred = 'map:columnMapping' AND c.pred = 'map:column' GROUP BY m.subj
), catalogued AS (
    SELECT name, [entry.name FOR entry IN dataset_columns] AS known_columns FROM datasets
)
SELECT p.subj AS concept, p.obj AS mapping, d.obj AS dataset,
    p.obj IN (SELECT subj FROM triples WHERE pred = 'map:isPrimary' AND obj = 'true') AS is_primary,
    (SELECT min(f.obj) FROM triples f WHERE f.pred = 'map:filter' AND f.subj = p.obj) AS row_filter,
    coalesce(names, []) AS mapped_columns, name IS NOT NULL AS dataset_known,
    [item FOR item IN coalesce(names, []) IF NOT list_contains(coalesce(known_columns, []), item)] AS missing_columns
FROM triples p JOIN triples d ON d.subj = p.obj AND d.pred = 'map:dataset'
LEFT JOIN mapped ON mapped.mapping = p.obj LEFT JOIN catalogued ON name = d.obj
WHERE p.pred = 'map:physicalMapping'
