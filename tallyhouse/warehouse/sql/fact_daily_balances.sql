WITH days AS (
    SELECT *, unnest(generate_series(
        greatest(opened_date, DATE '2024-07-01'), least(closed_date, DATE '2024-12-31'), INTERVAL 1 DAY
    ))::DATE AS balance_date
    FROM accounts
), moved AS (
    SELECT account_id, txn_date, sum(sum(amount)) OVER (PARTITION BY account_id ORDER BY txn_date) AS so_far
    FROM movements GROUP BY account_id, txn_date
)
SELECT d.account_id, balance_date, strftime(balance_date, '%Y%m%d')::INT AS date_key, customer_id,
    opening_balance + coalesce(so_far, 0) AS ledger_balance,
    ledger_balance + coalesce(overdraft_limit, 0) + coalesce(credit_limit, 0) AS available_balance
FROM days d ASOF LEFT JOIN moved m ON m.account_id = d.account_id AND d.balance_date >= m.txn_date
