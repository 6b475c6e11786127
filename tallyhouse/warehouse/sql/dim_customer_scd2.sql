WITH extracts AS (
    SELECT extract_date, row_number() OVER days AS extract_no, lead(extract_date) OVER days AS next_date
    FROM (SELECT DISTINCT extract_date FROM bank_customers) WINDOW days AS (ORDER BY extract_date)
), runs AS (
    SELECT *, extract_no - row_number()
        OVER (PARTITION BY customer_id, full_name, kyc_status, risk_rating ORDER BY extract_date) AS run
    FROM bank_customers JOIN extracts USING (extract_date)
), versions AS (
    SELECT customer_id, full_name, kyc_status, risk_rating, min(extract_date) AS opened,
        (row_number() OVER (PARTITION BY customer_id ORDER BY min(extract_date)))::INT AS version_no,
        first(onboarded_date ORDER BY extract_date) AS began, last(next_date ORDER BY extract_date) AS effective_to,
        last(email ORDER BY extract_date) AS email, last(customer_segment ORDER BY extract_date) AS customer_segment
    FROM runs GROUP BY customer_id, full_name, kyc_status, risk_rating, run
)
SELECT row_number() OVER (ORDER BY opened, customer_id) AS customer_key,
    customer_id, version_no, full_name, kyc_status, risk_rating, email, customer_segment,
    if(version_no = 1, least(opened, began), opened) AS effective_from, effective_to, effective_to IS NULL AS is_current
FROM versions
