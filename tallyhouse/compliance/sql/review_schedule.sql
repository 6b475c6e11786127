SELECT c.customer_id, a.record_date AS assessment_date, overall_risk,
    CASE
        WHEN overall_risk IN ('high', 'very_high') THEN 'enhanced_edd'
        WHEN a.record_id IS NOT NULL THEN 'standard_cdd'
    END AS assessment_type,
    a.record_date + if(assessment_type = 'enhanced_edd', 180, 365) AS next_review_date,
    CASE
        WHEN a.record_id IS NULL THEN 'never_assessed'
        WHEN next_review_date < DATE '2024-12-31' THEN 'overdue'
        ELSE 'current'
    END AS review_state,
    (SELECT max(s.record_date) FROM risk_records s WHERE s.record_type = 'screening' AND s.customer_id = c.customer_id)
        AS last_screening_date
FROM customers c LEFT JOIN latest_assessments a USING (customer_id) WHERE is_active
