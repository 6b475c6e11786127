WITH RECURSIVE linked AS (
    SELECT *, (SELECT min(p.ref_id) FROM reference_data p WHERE p.ref_type = r.ref_type AND p.code = r.parent_code)
        AS parent_id
    FROM reference_data r
), rooted AS (
    SELECT ref_id, 0 AS depth FROM linked WHERE parent_code IS NULL
    UNION ALL
    SELECT linked.ref_id, depth + 1 FROM linked JOIN rooted ON linked.parent_id = rooted.ref_id
)
SELECT ref_id, ref_type, code, name, is_active, target_table, depth IS NOT NULL AS loaded, depth AS hierarchy_level,
    CASE WHEN ref_type = 'gl_account' THEN depth >= 2 END AS is_posting_account
FROM reference_data
JOIN (
    VALUES ('product', 'products'), ('gl_account', 'chart_of_accounts'), ('cost_centre', 'cost_centres'),
        ('scheme', 'payment_schemes'), ('branch', 'dim_branch')
) targets (ref_type, target_table) USING (ref_type)
LEFT JOIN rooted USING (ref_id)
