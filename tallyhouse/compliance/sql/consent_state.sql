WITH decisive AS (
    SELECT DISTINCT ON (customer_id, consent_type) customer_id,
        if(is_consented AND (withdrawal_date IS NULL OR withdrawal_date > TIMESTAMP '2025-01-01'), consent_type, '')
            AS granted
    FROM crm WHERE record_type = 'consent' AND record_ts < TIMESTAMP '2025-01-01'
    ORDER BY record_ts DESC, record_id DESC
)
SELECT customer_id,
    count(*) FILTER (granted = 'email_marketing') > 0 AS email_marketing,
    count(*) FILTER (granted = 'sms_marketing') > 0 AS sms_marketing,
    count(*) FILTER (granted = 'phone_marketing') > 0 AS phone_marketing,
    count(*) FILTER (granted = 'post_marketing') > 0 AS post_marketing,
    count(*) FILTER (granted = 'third_party_sharing') > 0 AS third_party_sharing,
    count(*) FILTER (granted = 'profiling') > 0 AS profiling,
    count(*) FILTER (granted = 'analytics') > 0 AS analytics
FROM decisive GROUP BY customer_id
