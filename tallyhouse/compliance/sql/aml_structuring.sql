WITH qualifying AS (FROM customer_movements WHERE amount >= 9000 AND amount < 10000)
SELECT customer_id, window_end, min(txn_date) AS first_date, count(*) AS txn_count,
    count(DISTINCT account_id) AS account_count, sum(amount) AS window_amount
FROM (SELECT DISTINCT customer_id, txn_date AS window_end FROM qualifying) JOIN qualifying USING (customer_id)
WHERE window_end - txn_date BETWEEN 0 AND 6
GROUP BY ALL HAVING txn_count >= 3
