SELECT entry_id, 'BATCH-' || strftime(min(cutoff), '%Y%m%d') || '-001' AS load_batch_id,
    journal_id, entry_date, account_code, debit_amount, credit_amount
FROM ledger
JOIN (
    VALUES (TIMESTAMP '2024-10-01 02:30:00'), (TIMESTAMP '2024-11-01 02:30:00'),
        (TIMESTAMP '2024-12-01 02:30:00'), (TIMESTAMP '2025-01-01 02:30:00')
) runs (cutoff) ON ingested_at <= cutoff
GROUP BY ALL
