WITH RECURSIVE chain AS (
    SELECT ref_type, code, code AS ancestor, name, parent_code, [code] AS path FROM reference_data
    UNION ALL
    SELECT c.ref_type, c.code, p.code, p.name, p.parent_code, list_append(c.path, p.code)
    FROM chain c JOIN reference_data p ON p.ref_type = c.ref_type AND p.code = c.parent_code
    WHERE NOT list_contains(c.path, p.code)
)
SELECT ref_type, code, ancestor, name, parent_code IS NULL AS is_root, (len(path) - 1)::INT AS depth FROM chain
