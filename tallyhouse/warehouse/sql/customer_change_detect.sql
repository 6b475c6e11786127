WITH steps AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous_extract_date
    FROM (SELECT DISTINCT extract_date FROM bank_customers) QUALIFY previous_extract_date IS NOT NULL
), present AS (
    SELECT DISTINCT s.*, customer_id
    FROM steps s JOIN bank_customers c ON c.extract_date IN (s.extract_date, s.previous_extract_date)
), compared AS (
    SELECT p.*, b.customer_id IS NULL AS is_new, a.customer_id IS NULL AS is_deleted,
        [name FOR name IN [
            if(a.full_name IS DISTINCT FROM b.full_name, 'full_name', NULL),
            if(a.kyc_status IS DISTINCT FROM b.kyc_status, 'kyc_status', NULL),
            if(a.risk_rating IS DISTINCT FROM b.risk_rating, 'risk_rating', NULL)
        ] IF name IS NOT NULL] AS differing
    FROM present p
    LEFT JOIN bank_customers b ON b.customer_id = p.customer_id AND b.extract_date = p.previous_extract_date
    LEFT JOIN bank_customers a ON a.customer_id = p.customer_id AND a.extract_date = p.extract_date
)
SELECT extract_date, customer_id, previous_extract_date,
    CASE WHEN is_new THEN 'new' WHEN is_deleted THEN 'deleted' WHEN differing = [] THEN 'unchanged' ELSE 'changed' END
        AS change_type,
    if(change_type = 'changed', differing, []) AS changed_columns
FROM compared
