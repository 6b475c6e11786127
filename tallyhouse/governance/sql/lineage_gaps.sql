SELECT d.name AS dataset, starts_with(d.name, 'warehouse_reporting.') AS is_report,
    d.name IN (SELECT name FROM catalog_entries WHERE entry_type = 'gap') AS has_gap_note,
    (SELECT count(DISTINCT downstream) FROM lineage WHERE upstream = d.name AND downstream <> d.name)
        AS direct_consumers
FROM datasets d
WHERE starts_with(d.name, 'warehouse_') AND d.name NOT IN (SELECT downstream FROM lineage WHERE upstream <> downstream)
