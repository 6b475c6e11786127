SELECT record_id AS case_id, c.customer_id, record_date AS opened_date,
    coalesce(list(alert_id ORDER BY alert_id) FILTER (alert_id IS NOT NULL), []) AS linked_alerts,
    count(alert_id) AS alert_count, coalesce(sum(trigger_amount), 0) AS total_suspicious_amount
FROM risk_records c
LEFT JOIN alerts a ON a.customer_id = c.customer_id
    AND alert_date::DATE BETWEEN record_date - 30 AND coalesce(closed_date, 'infinity')
WHERE record_type = 'aml_case' GROUP BY ALL
