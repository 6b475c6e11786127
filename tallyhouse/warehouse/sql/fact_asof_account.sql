SELECT txn_id, t.account_id, txn_date, amount, version_no, effective_from, v.status AS account_status, credit_limit
FROM transactions t
LEFT JOIN {{dim_account_scd2}} v
    ON v.account_id = t.account_id AND txn_date >= effective_from AND txn_date < coalesce(effective_to, 'infinity')
