SELECT scheme_id, payment_ts::DATE AS flow_date, currency, scheme_code,
    count(*) FILTER (record_type = 'instruction') AS out_count,
    sum(if(record_type = 'instruction', amount, 0)) AS out_amount,
    count(*) FILTER (record_type = 'receipt') AS in_count, sum(if(record_type = 'receipt', amount, 0)) AS in_amount,
    sum(if(record_type = 'receipt', amount, -amount)) AS net_amount
FROM payments LEFT JOIN schemes USING (scheme_id)
WHERE record_type = 'instruction' AND status IN ('sent', 'settled')
    OR record_type = 'receipt' AND status IN ('received', 'applied')
GROUP BY ALL
