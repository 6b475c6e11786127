SELECT customer_id, account_id, 'primary' AS relationship_type,
    opened_date AS effective_from, NULL::DATE AS effective_to, true AS is_current
FROM accounts JOIN products USING (product_id) JOIN customers USING (customer_id)
