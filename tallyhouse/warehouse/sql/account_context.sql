SELECT account_id, a.customer_id, status, product_category, coalesce(customer_type, 'personal') AS customer_type,
    c.customer_id IS NOT NULL AS customer_known,
    coalesce(status = 'active' AND product_category IN ('current_account', 'business_current'), false)
        AS mandate_eligible
FROM accounts a JOIN products USING (product_id) LEFT JOIN customers c ON c.customer_id = a.customer_id
WHERE status IN ('active', 'in_arrears')
