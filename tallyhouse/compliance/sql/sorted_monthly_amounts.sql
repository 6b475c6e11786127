SELECT date_trunc('month', txn_date)::DATE AS report_month, txn_type, list(abs(amount) ORDER BY abs(amount)) AS amounts
FROM movements GROUP BY ALL
