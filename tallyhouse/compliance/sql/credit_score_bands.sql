SELECT record_id, customer_id, record_date AS score_date, score_value,
    CASE
        WHEN score_value BETWEEN 0 AND 299 THEN 'very_poor'
        WHEN score_value BETWEEN 300 AND 499 THEN 'poor'
        WHEN score_value BETWEEN 500 AND 649 THEN 'fair'
        WHEN score_value BETWEEN 650 AND 799 THEN 'good'
        WHEN score_value BETWEEN 800 AND 999 THEN 'excellent'
    END AS score_band,
    CASE
        WHEN score_value BETWEEN 0 AND 499 THEN ['missed_payments', 'high_utilisation', 'short_credit_history']
        WHEN score_value BETWEEN 500 AND 699 THEN ['moderate_utilisation', 'limited_credit_mix']
        WHEN score_value BETWEEN 700 AND 999 THEN ['low_utilisation', 'long_credit_history', 'diverse_credit_mix']
    END AS factors,
    '["' || array_to_string(factors, '","') || '"]' AS factors_json
FROM risk_records WHERE record_type = 'credit_score'
