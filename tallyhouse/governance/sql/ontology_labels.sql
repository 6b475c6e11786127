SELECT l.subj AS concept, l.obj AS label, c.obj AS comment,
    row_number() OVER (ORDER BY l.subj, l.obj, c.obj) AS position
FROM triples l LEFT JOIN triples c ON c.subj = l.subj AND c.pred = 'rdfs:comment'
WHERE l.pred = 'rdfs:label'
