SELECT txn_type, channel, count(*) AS zero_count, count(DISTINCT account_id) AS account_count,
    min(txn_date) AS first_date, max(txn_date) AS last_date, txn_count, 100 * count(*) / txn_count AS zero_pct
FROM (SELECT *, count(*) OVER (PARTITION BY txn_type, channel) AS txn_count FROM transactions)
WHERE amount = 0 GROUP BY txn_type, channel, txn_count
