WITH holdings AS (
    SELECT customer_id, count(*) FILTER (status = 'active') AS active, count(DISTINCT product_category) AS categories,
        sum(balance) AS balance
    FROM year_end_accounts JOIN products USING (product_id) GROUP BY customer_id
), recent AS (
    SELECT customer_id, count(*) AS txns, sum(greatest(amount, 0)) AS credits, sum(greatest(-amount, 0)) AS debits,
        max(txn_date) AS last_txn_date
    FROM {{fact_transactions}} WHERE txn_date >= DATE '2024-09-30' GROUP BY customer_id
)
SELECT customer_id, full_name, customer_type, (2024 - year(date_of_birth))::INT AS age, postcode, city,
    if(city IS NULL, 'Unknown', coalesce(r.region, 'Other')) AS region,
    date_diff('month', effective_from, DATE '2024-12-31')::INT AS tenure_months,
    coalesce(active, 0) AS num_active_accounts, coalesce(categories, 0) AS num_products,
    coalesce(balance, 0) AS total_balance, coalesce(txns, 0) AS txn_count_3m,
    coalesce(credits, 0) AS txn_total_credit_3m, coalesce(debits, 0) AS txn_total_debit_3m, last_txn_date,
    risk_rating, kyc_status, credit_score_band,
    (SELECT count(*) FROM alerts a WHERE a.customer_id = c.customer_id) AS aml_alert_count,
    customer_segment, preferred_channel,
    (SELECT count(*) FROM crm WHERE crm.customer_id = c.customer_id AND record_type = 'complaint') AS complaint_count
FROM {{dim_customer}} c
LEFT JOIN holdings USING (customer_id) LEFT JOIN recent USING (customer_id) LEFT JOIN {{city_regions}} r USING (city)
