SELECT account_id, customer_id, account_number, sort_code, product_code, product_name, product_category,
    status AS account_status, currency, credit_limit, overdraft_limit, opened_date, closed_date,
    opened_date AS effective_from, NULL::DATE AS effective_to, true AS is_current
FROM accounts JOIN products USING (product_id)
