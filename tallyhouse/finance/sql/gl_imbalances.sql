SELECT if(grouping(batch_id) = 0, 'batch', 'journal') AS level, coalesce(batch_id, journal_id) AS group_id,
    count(*) AS line_count, sum(debit_amount) AS total_debits, sum(credit_amount) AS total_credits,
    sum(net) AS imbalance, min(entry_date) AS first_entry_date, bool_or(is_manual) AS has_manual_line
FROM ledger GROUP BY GROUPING SETS (batch_id, journal_id) HAVING abs(imbalance) > 0.01
