SELECT search_term, entry_id, entry_type, name, dataset, status, severity
FROM (SELECT *, unnest(['liquidity', 'stg_', 'Quality issues']) AS search_term FROM catalog_entries)
WHERE entry_type IN ('term', 'assertion') AND contains(lower(name), lower(search_term))
    OR entry_type = 'term' AND contains(lower(description), lower(search_term))
    OR entry_type = 'assertion' AND contains(lower(dataset), lower(search_term))
    OR entry_type = 'assertion' AND status = 'FAIL' AND search_term = 'Quality issues'
