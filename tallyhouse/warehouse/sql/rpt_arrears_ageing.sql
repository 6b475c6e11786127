WITH overdue AS (
    SELECT product_category, greatest(-balance, 0) AS owed,
        DATE '2024-12-31' - coalesce((
            SELECT max(txn_date) FROM movements m
            WHERE m.account_id = a.account_id AND amount > 0 AND txn_date <= DATE '2024-12-31'
        ), opened_date) - 30 AS days_past_due
    FROM year_end_accounts a JOIN products USING (product_id) WHERE status IN ('in_arrears', 'default')
), cells AS (
    SELECT unnest(['personal_loan', 'mortgage', 'business_loan', 'credit_card']) AS product_category, *
    FROM (
        VALUES ('1-30_days', 1, 30), ('31-60_days', 31, 60), ('61-90_days', 61, 90), ('91-180_days', 91, 180),
            ('181-365_days', 181, 365), ('over_365_days', 366, 2147483647)
    ) buckets (ageing_bucket, first_day, last_day)
)
SELECT DATE '2024-12-31' AS report_date, c.product_category, ageing_bucket, count(owed) AS account_count,
    coalesce(sum(owed), 0) AS total_outstanding,
    ((400 * total_outstanding)::BIGINT + 3) // 6 * 0.01 AS total_arrears_amount,
    round(total_outstanding * 0.2, 2) AS provision_amount
FROM cells c
LEFT JOIN overdue o ON o.product_category = c.product_category AND days_past_due BETWEEN first_day AND last_day
GROUP BY c.product_category, ageing_bucket
