SELECT txn_id, customer_id, txn_date, amount, avg(abs(amount)) OVER customer AS customer_mean,
    abs(amount) >= 10000 AS over_threshold,
    abs(amount) * count(*) OVER customer > 20 * sum(abs(amount)) OVER customer AS over_mean
FROM customer_movements WINDOW customer AS (PARTITION BY customer_id)
QUALIFY over_threshold OR over_mean
