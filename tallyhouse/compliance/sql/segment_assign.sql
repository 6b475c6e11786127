SELECT customer_id, customer_segment AS segment_code, coalesce(name, customer_segment) AS segment_name,
    extract_date AS assigned_date, true AS is_current
FROM customers
LEFT JOIN (
    VALUES ('Mass Market'), ('Mass Affluent'), ('High Net Worth'), ('Young Professional'), ('Student'), ('Retired'),
        ('Small Business'), ('Growing Business')
) names (name) ON customer_segment = lower(replace(name, ' ', '_'))
WHERE is_active AND customer_segment <> ''
