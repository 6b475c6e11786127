SELECT txn_id, txn_date, amount, t.account_id, a.version_no AS account_version_no, a.status AS account_status,
    product_code, a.customer_id, c.version_no AS customer_version_no, kyc_status, risk_rating
FROM transactions t
LEFT JOIN {{dim_account_scd2}} a ON a.account_id = t.account_id
    AND txn_date >= a.effective_from AND txn_date < coalesce(a.effective_to, DATE 'infinity')
LEFT JOIN {{dim_customer_scd2}} c ON c.customer_id = a.customer_id
    AND txn_date >= c.effective_from AND txn_date < coalesce(c.effective_to, DATE 'infinity')
