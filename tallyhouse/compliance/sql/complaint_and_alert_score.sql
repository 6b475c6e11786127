WITH counted AS (
    SELECT c.customer_id,
        (SELECT count(*) FROM crm WHERE crm.customer_id = c.customer_id AND crm.record_type = 'complaint')
            AS complaint_count,
        (SELECT count(*) FROM alerts WHERE alerts.customer_id = c.customer_id) AS alert_count,
        if(score_value BETWEEN 0 AND 999, score_value, NULL) AS credit_score
    FROM customers c LEFT JOIN current_scores USING (customer_id)
)
SELECT *, avg(credit_score) OVER () AS group_avg_score FROM counted WHERE complaint_count > 0 AND alert_count > 0
