WITH hits (customer_id, alert_type, alert_day, amount) AS (
    SELECT customer_id, 'large_cash', txn_date, abs(amount) FROM {{aml_large_amounts}}
    UNION ALL SELECT customer_id, 'structuring', window_end, window_amount FROM {{aml_structuring}}
    UNION ALL SELECT customer_id, 'rapid_movement', debit_timestamp::DATE, credit_amount FROM {{aml_rapid_movement}}
    UNION ALL SELECT customer_id, 'dormant_reactivation', reactivation_date, day_amount
        FROM {{aml_dormant_reactivation}}
)
SELECT row_number() OVER (ORDER BY alert_day, customer_id, alert_type) AS alert_id, customer_id, alert_type, alert_day,
    count(*) AS hit_count, max(amount) AS trigger_amount, 'open' AS status
FROM hits GROUP BY customer_id, alert_type, alert_day
