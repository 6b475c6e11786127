WITH catalogued AS (SELECT upstream, downstream FROM lineage),
modelled AS (
    SELECT regexp_replace(subj, '^urn:dataset:', ''), regexp_replace(obj, '^urn:dataset:', '')
    FROM triples WHERE pred = 'lin:transformedTo'
)
SELECT *, 'catalog' AS only_in FROM (FROM catalogued EXCEPT FROM modelled)
UNION ALL SELECT *, 'ontology' FROM (FROM modelled EXCEPT FROM catalogued)
