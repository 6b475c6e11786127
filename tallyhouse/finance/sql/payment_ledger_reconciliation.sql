WITH paid AS (
    SELECT reference, count(*) AS payments, sum(amount) AS paid FROM payments
    WHERE currency = 'GBP' AND status IN ('settled', 'applied') AND reference IS NOT NULL GROUP BY ALL
), posted AS (
    SELECT source_reference AS reference, count(DISTINCT journal_id) AS journals, sum(debit_amount) AS posted
        FROM ledger
    WHERE source_system = 'payments' AND source_reference IS NOT NULL GROUP BY ALL
)
SELECT reference,
    CASE WHEN journals IS NULL THEN 'not_posted' WHEN payments IS NULL THEN 'no_payment' ELSE 'amount_differs' END
        AS break_type,
    coalesce(payments, 0) AS payment_count, coalesce(paid, 0) AS payment_amount,
    coalesce(journals, 0) AS journal_count, coalesce(posted, 0) AS ledger_amount,
    payment_amount - ledger_amount AS difference
FROM paid FULL JOIN posted USING (reference)
WHERE coalesce(abs(paid - posted) > 0.01, true)
