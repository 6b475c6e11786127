WITH ancestors AS (
    FROM {{subclass_closure}} UNION SELECT obj, obj, 0 FROM triples WHERE pred = 'rdfs:domain'
)
SELECT DISTINCT ON (concept, property, related_concept)
    subclass AS concept, p.subj AS property, r.obj AS related_concept, superclass AS declared_on, depth
FROM triples p
JOIN triples d ON d.subj = p.subj AND d.pred = 'rdfs:domain'
JOIN triples r ON r.subj = p.subj AND r.pred = 'rdfs:range'
JOIN ancestors ON superclass = d.obj
WHERE p.pred = 'rdf:type' AND p.obj = 'owl:ObjectProperty'
ORDER BY depth, declared_on
