WITH rules AS (
    SELECT unnest(types) AS txn_type, debited, credited
    FROM (
        VALUES (['direct_debit', 'standing_order', 'faster_payment', 'transfer_in', 'bacs', 'chaps'], '2110', '1120'),
            (['salary'], '2110', '4210'), (['card_payment'], '2110', '4220'), (['interest'], '5110', '2120'),
            (['fee'], '4210', '2110'), (['loan_repayment'], '1210', '2110'), (['mortgage_payment'], '1220', '2110'),
            (['transfer_out'], '1120', '2110'), (['atm_withdrawal'], '2110', '1130')
    ) listed (types, debited, credited)
)
SELECT txn_id, side, 'JNL-' || txn_id AS journal_id, 'BATCH-' || strftime(txn_date, '%Y%m%d') AS batch_id,
    txn_date AS entry_date, if(side = 'debit', debited, credited) AS account_code,
    if(side = 'debit', abs(amount), 0) AS debit_amount, if(side = 'credit', abs(amount), 0) AS credit_amount,
    array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(txn_type, '_')], ' ') || ' posting'
        AS description
FROM (SELECT *, unnest(['debit', 'credit']) AS side FROM movements JOIN rules USING (txn_type) WHERE amount <> 0)
