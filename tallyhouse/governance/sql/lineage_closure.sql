WITH RECURSIVE paths (upstream, downstream, depth) USING KEY (upstream, downstream) AS (
    SELECT DISTINCT upstream, downstream, 1 FROM lineage
    UNION ALL
    SELECT DISTINCT p.upstream, e.downstream, p.depth + 1
    FROM paths p JOIN lineage e ON e.upstream = p.downstream
    ANTI JOIN recurring.paths known ON known.upstream = p.upstream AND known.downstream = e.downstream
)
SELECT *, starts_with(downstream, 'warehouse_reporting.') AS is_report FROM paths WHERE upstream <> downstream
