SELECT r.entry_id, r.reversal_of, r.entry_date, r.account_code, r.debit_amount, r.credit_amount,
    o.entry_date AS original_date,
    CASE
        WHEN o.entry_id IS NULL THEN 'no_original'
        WHEN count(*) OVER (PARTITION BY r.reversal_of) > 1 THEN 'reversed_repeatedly'
        WHEN (r.account_code, r.debit_amount, r.credit_amount) = (o.account_code, o.credit_amount, o.debit_amount)
            THEN 'cancels'
        ELSE 'does_not_cancel'
    END AS finding,
    date_trunc('month', r.entry_date) != date_trunc('month', o.entry_date) AS crosses_period
FROM ledger r LEFT JOIN ledger o ON o.entry_id = r.reversal_of
WHERE r.reversal_of IS NOT NULL
