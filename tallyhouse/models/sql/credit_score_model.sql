WITH borrowers AS (
    SELECT customer_id, max(if(status IN ('in_arrears', 'default'), 1, 0)) AS label
    FROM accounts JOIN products USING (product_id)
    WHERE product_category IN ('personal_loan', 'mortgage', 'business_loan', 'credit_card') GROUP BY customer_id
)
SELECT customer_id,
    CASE WHEN label IS NULL THEN 'unlabelled' WHEN day(onboarded_date) % 3 = 0 THEN 'test' ELSE 'train' END AS split,
    label
FROM customers LEFT JOIN borrowers USING (customer_id) WHERE is_active
