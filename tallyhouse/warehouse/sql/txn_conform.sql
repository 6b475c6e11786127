SELECT txn_id,
    if(txn_type IN ('salary', 'transfer_in', 'interest'), abs(amount), -abs(amount)) AS signed_amount,
    CASE
        WHEN txn_type IN ('direct_debit', 'standing_order', 'bacs', 'interest', 'fee') THEN 'batch'
        WHEN txn_type = 'atm_withdrawal' THEN 'atm'
        WHEN txn_type = 'chaps' THEN 'api'
        ELSE channel
    END AS standard_channel,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(replace(txn_type, '_', ' '), ' ')], ' ')
        || coalesce(' - ' || counterparty_name, '') AS narrative,
    signed_amount <> amount AS sign_changed,
    standard_channel IS DISTINCT FROM channel AS channel_changed
FROM transactions
