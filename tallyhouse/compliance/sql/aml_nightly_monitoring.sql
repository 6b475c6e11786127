WITH nights(night) AS (VALUES (DATE '2024-12-30'), (DATE '2024-12-31'), (DATE '2025-01-01')),
owners AS (
    SELECT night, account_id, customer_id FROM nights JOIN bank_accounts ON ingested_at::DATE <= night
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY night)),
seen AS (
    SELECT DISTINCT night, customer_id, account_id, txn_id, txn_date, txn_timestamp, amount
    FROM bank_transactions JOIN owners USING (account_id) WHERE status = 'completed' AND ingested_at::DATE <= night),
just_under AS (SELECT * FROM seen WHERE amount >= 9000 AND amount < 10000),
hits(night, customer_id, alert_type, alert_day, amount) AS (
    SELECT night, customer_id, 'large_cash', txn_date, abs(amount) FROM seen
    WINDOW own AS (PARTITION BY night, customer_id)
    QUALIFY abs(amount) >= 10000 OR abs(amount) * count(*) OVER own > 20 * sum(abs(amount)) OVER own
    UNION ALL
    SELECT night, customer_id, 'structuring', window_end, sum(amount)
    FROM (SELECT DISTINCT night, customer_id, txn_date AS window_end FROM just_under) JOIN just_under USING (night, customer_id)
    WHERE txn_date BETWEEN window_end - 6 AND window_end GROUP BY night, customer_id, window_end HAVING count(*) >= 3
    UNION ALL
    SELECT night, customer_id, 'rapid_movement', min(debit.txn_timestamp)::DATE, credit.amount
    FROM seen credit JOIN seen debit USING (night, customer_id)
    WHERE credit.amount >= 5000 AND debit.amount <= -4500 AND -debit.amount BETWEEN 0.9 * credit.amount AND credit.amount
        AND debit.txn_timestamp > credit.txn_timestamp AND debit.txn_timestamp <= credit.txn_timestamp + INTERVAL 72 HOUR
    GROUP BY night, customer_id, credit.txn_id, credit.amount
    UNION ALL
    SELECT night, customer_id, 'dormant_reactivation', txn_date, sum(abs(amount)) FROM seen
    GROUP BY night, customer_id, account_id, txn_date
    QUALIFY txn_date - lag(txn_date) OVER (PARTITION BY night, account_id ORDER BY txn_date) >= 90),
first_raised AS (
    SELECT night, customer_id, alert_type, alert_day, count(*) AS hit_count, max(amount) AS trigger_amount
    FROM hits GROUP BY night, customer_id, alert_type, alert_day
    QUALIFY night = min(night) OVER (PARTITION BY customer_id, alert_type, alert_day))
SELECT row_number() OVER (ORDER BY night, alert_day, customer_id, alert_type) AS alert_id, * EXCLUDE (night), 'open' AS status
FROM first_raised
