SELECT DATE '2024-12-01' AS report_month, product_code, product_name, product_category,
    count(*) FILTER (status = 'active') AS active_accounts,
    count(*) FILTER (opened_date >= DATE '2024-12-01') AS new_accounts,
    count(*) FILTER (status = 'closed') AS closed_accounts,
    sum(balance) AS total_balance,
    (((200 * sum(balance))::HUGEINT + sign(sum(balance)) * count(*)) // (2 * count(*)))::BIGINT * 0.01 AS avg_balance,
    count(*) FILTER (status IN ('in_arrears', 'default')) AS arrears_count,
    coalesce(sum(-balance) FILTER (status IN ('in_arrears', 'default') AND balance < 0), 0) AS arrears_outstanding
FROM year_end_accounts JOIN products USING (product_id)
GROUP BY product_code, product_name, product_category
