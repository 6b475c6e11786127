WITH raised AS (
    SELECT *, date_trunc('month', alert_date)::DATE AS report_month,
        (epoch_us(resolution_date) - epoch_us(alert_date)) // 86400000000 AS whole_days
    FROM alerts
), cases AS (FROM risk_records WHERE record_type = 'aml_case')
SELECT report_month, count(*) AS total_alerts, histogram(alert_type)::MAP(TEXT, BIGINT) AS alerts_by_type,
    count(*) FILTER (status = 'open') AS alerts_open, count(*) FILTER (status = 'closed') AS alerts_closed,
    count(*) FILTER (status = 'escalated') AS alerts_escalated, count(*) FILTER (status = 'sar_filed') AS sars_filed,
    (20000 * count(*) FILTER (status = 'false_positive') + count(*)) // (2 * count(*)) * 0.01 AS false_positive_rate,
    ((20 * sum(whole_days) + sign(sum(whole_days)) * count(whole_days)) // nullif(2 * count(whole_days), 0))::BIGINT
        * 0.1 AS avg_resolution_days,
    (SELECT count(*) FROM cases WHERE date_trunc('month', record_date) = report_month) AS cases_opened,
    (SELECT count(*) FROM cases WHERE date_trunc('month', closed_date) = report_month) AS cases_closed,
    count(DISTINCT customer_id) FILTER (risk_score > 70) AS high_risk_customers,
    coalesce(sum(trigger_amount), 0) AS total_suspicious_amount
FROM raised GROUP BY report_month
