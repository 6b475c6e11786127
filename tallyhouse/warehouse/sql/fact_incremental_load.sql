WITH offers AS (
    SELECT t.txn_id, t.account_id, t.txn_date, t.amount, l.extract_date, a.customer_id,
        min(a.extract_date) OVER (PARTITION BY t.txn_id) AS load_date
    FROM transactions t
    JOIN (SELECT DISTINCT extract_date FROM bank_accounts) l ON t.ingested_at::DATE <= l.extract_date + 1
    LEFT JOIN bank_accounts a ON a.account_id = t.account_id AND a.extract_date = l.extract_date
)
SELECT txn_id, if(load_date IS NULL, 'held', 'loaded') AS state, load_date,
    (count(*) FILTER (load_date IS NULL OR extract_date <= load_date))::INT AS attempts,
    account_id, max(customer_id) FILTER (extract_date = load_date) AS customer_id, txn_date, amount
FROM offers GROUP BY ALL
