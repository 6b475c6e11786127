WITH filters AS (
    SELECT d.subj AS mapping, d.obj AS dataset, f.obj AS row_filter,
        regexp_extract_all(regexp_replace(f.obj, '''[^'']*(''|$)', ' ', 'g'), '[A-Za-z0-9_.]+\(?') AS tokens
    FROM triples d JOIN triples f USING (subj) WHERE d.pred = 'map:dataset' AND f.pred = 'map:filter'
), words AS (
    SELECT *, rtrim(token, '(') AS word
    FROM (SELECT * EXCLUDE (tokens), unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM filters)
), placed AS (
    SELECT *, coalesce(upper(lag(word) OVER in_order) = 'FROM', false) AS after_from,
        bool_or(upper(word) = 'SELECT') OVER in_order AS in_subquery
    FROM words WINDOW in_order AS (PARTITION BY mapping, dataset, row_filter ORDER BY place)
), named AS (
    SELECT *, arg_min(word, place) FILTER (after_from) OVER (PARTITION BY mapping, dataset, row_filter) AS queried
    FROM placed
    QUALIFY regexp_matches(word, '^[A-Za-z_]') AND word = token AND NOT after_from AND upper(word) NOT IN
        ('AND', 'OR', 'NOT', 'IN', 'IS', 'NULL', 'LIKE', 'BETWEEN', 'TRUE', 'FALSE', 'SELECT', 'FROM', 'WHERE')
), resolved AS (
    SELECT *, EXISTS (
        FROM (SELECT name, unnest(dataset_columns) AS described FROM datasets) c
        WHERE c.name = coalesce(CASE WHEN in_subquery THEN queried END, n.dataset) AND c.described.name = word
    ) AS is_known
    FROM named n
)
SELECT mapping, dataset, row_filter,
    list_sort(coalesce(list(DISTINCT word) FILTER (word IS NOT NULL), [])) AS filter_columns,
    list_sort(coalesce(list(DISTINCT word) FILTER (NOT is_known), [])) AS unknown_columns,
    coalesce(bool_and(is_known), true) AS passed
FROM filters LEFT JOIN resolved USING (mapping, dataset, row_filter) GROUP BY ALL
