SELECT entry_id, strftime(entry_date, '%Y%m%d')::INT AS date_key, journal_id, batch_id, account_code,
    category AS account_type, cost_centre_code, debit_amount, credit_amount, net AS net_amount,
    currency, source_system, description, abs(sum(net) OVER (PARTITION BY journal_id)) <= 0.01 AS journal_balanced
FROM ledger LEFT JOIN chart USING (account_code)
