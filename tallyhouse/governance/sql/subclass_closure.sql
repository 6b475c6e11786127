WITH RECURSIVE steps AS (SELECT subj, obj FROM triples WHERE pred = 'rdfs:subClassOf'),
paths (subclass, superclass, depth) USING KEY (subclass, superclass) AS (
    SELECT subj, obj, 1 FROM steps
    UNION ALL
    SELECT DISTINCT p.subclass, s.obj, p.depth + 1
    FROM paths p JOIN steps s ON s.subj = p.superclass
    ANTI JOIN recurring.paths known ON known.subclass = p.subclass AND known.superclass = s.obj
)
FROM paths WHERE subclass <> superclass
