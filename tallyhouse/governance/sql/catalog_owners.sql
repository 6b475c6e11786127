WITH claims AS (
    SELECT name AS owner_name, owner_role, unnest(targets) AS target FROM catalog_entries WHERE entry_type = 'owner'
)
SELECT d.name AS dataset, owner_name, c.owner_role,
    CASE WHEN bool_or(target = d.name) THEN 'exact' WHEN bool_or(target <> '*') THEN 'prefix'
        WHEN bool_or(target = '*') THEN 'all' END AS match_kind,
    count(owner_name) OVER (PARTITION BY d.name) AS owner_count
FROM datasets d
LEFT JOIN claims c ON target IN (d.name, '*') OR ends_with(target, '.*') AND starts_with(d.name, target[:-2])
GROUP BY d.name, owner_name, c.owner_role
