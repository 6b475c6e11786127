SELECT 'edge' AS kind, name AS entry_name, place::INT AS position,
    edge.upstream, edge.downstream, edge.transformation, edge.schedule, NULL AS note
FROM (
    SELECT name, unnest(edges) AS edge, generate_subscripts(edges, 1) AS place
    FROM catalog_entries WHERE entry_type = 'flow'
)
WHERE edge.upstream ILIKE '%risk%' OR edge.downstream ILIKE '%risk%'
UNION ALL
SELECT 'gap', name, 0, NULL, NULL, NULL, NULL, description
FROM catalog_entries WHERE entry_type = 'gap' AND (name ILIKE '%risk%' OR description ILIKE '%risk%')
