SELECT (SELECT count(*) FROM customers WHERE risk_rating = 'high') AS high_risk_customers,
    count(DISTINCT customer_id) AS borrowers, count(*) AS loan_accounts,
    coalesce(sum(-balance) FILTER (balance < 0), 0) AS total_outstanding
FROM year_end_accounts JOIN products USING (product_id) JOIN customers USING (customer_id)
WHERE risk_rating = 'high' AND product_category IN ('personal_loan', 'mortgage', 'business_loan')
