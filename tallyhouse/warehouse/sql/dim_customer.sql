WITH contacts AS (
    SELECT DISTINCT ON (customer_id) * FROM crm WHERE record_type = 'contact' ORDER BY record_ts DESC, record_id DESC
)
SELECT c.customer_id, customer_ref, customer_type, full_name, date_of_birth, email, kyc_status, risk_rating,
    customer_segment,
    ([entry.postcode FOR entry IN addresses IF entry.is_primary])[-1] AS postcode,
    ([entry.city FOR entry IN addresses IF entry.is_primary])[-1] AS city,
    preferred_channel, relationship_manager, assigned_branch,
    s.score_value AS credit_score_value, b.score_band AS credit_score_band,
    coalesce(a.pep_status, false) AS pep_status,
    onboarded_date AS effective_from, NULL::DATE AS effective_to, true AS is_current,
    ['core_banking', 'crm', 'risk'] AS source_systems
FROM customers c
LEFT JOIN contacts USING (customer_id)
LEFT JOIN current_scores s USING (customer_id)
LEFT JOIN latest_assessments a USING (customer_id)
LEFT JOIN {{credit_score_bands}} b ON b.record_id = s.record_id
