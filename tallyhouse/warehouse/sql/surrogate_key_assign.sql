SELECT *, row_number() OVER (PARTITION BY entity ORDER BY first_seen, natural_id) AS surrogate_key
FROM (
    SELECT 'customer' AS entity, customer_id AS natural_id, min(extract_date) AS first_seen
    FROM bank_customers GROUP BY customer_id
    UNION ALL SELECT 'account', account_id, min(extract_date) FROM bank_accounts GROUP BY account_id
)
