SELECT alert_id, customer_id, alert_date, alert_type, trigger_amount, risk_score, status, assigned_to,
    resolution_date, updated_at
FROM alerts
