SELECT txn_id, account_id, txn_timestamp, amount, t.status,
    opening_balance + sum(if(t.status = 'completed', amount, 0))
        OVER (PARTITION BY account_id ORDER BY txn_timestamp, txn_id) AS balance_after
FROM transactions t LEFT JOIN accounts USING (account_id)
