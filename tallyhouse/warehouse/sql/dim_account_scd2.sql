WITH extracts AS (
    SELECT extract_date, row_number() OVER days AS extract_no, lead(extract_date) OVER days AS next_date
    FROM (SELECT DISTINCT extract_date FROM bank_accounts) WINDOW days AS (ORDER BY extract_date)
), runs AS (
    SELECT *, extract_no - row_number() OVER (PARTITION BY account_id, status, credit_limit ORDER BY extract_date)
        AS run
    FROM bank_accounts JOIN extracts USING (extract_date) LEFT JOIN products USING (product_id)
), versions AS (
    SELECT account_id, status, credit_limit, min(extract_date) AS opened,
        (row_number() OVER (PARTITION BY account_id ORDER BY min(extract_date)))::INT AS version_no,
        first(opened_date ORDER BY extract_date) AS began, last(next_date ORDER BY extract_date) AS effective_to,
        last(customer_id ORDER BY extract_date) AS customer_id, last(product_code ORDER BY extract_date) AS product_code
    FROM runs GROUP BY account_id, status, credit_limit, run
)
SELECT row_number() OVER (ORDER BY account_id, version_no) AS account_key,
    account_id, version_no, status, credit_limit, customer_id, product_code,
    if(version_no = 1, least(opened, began), opened) AS effective_from, effective_to, effective_to IS NULL AS is_current
FROM versions
