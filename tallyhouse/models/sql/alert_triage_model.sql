WITH labelled AS (
    SELECT *, CASE WHEN status = 'false_positive' THEN 0 WHEN status IN ('sar_filed', 'closed') THEN 1 END AS label
    FROM alerts
)
SELECT alert_id,
    CASE WHEN label IS NULL THEN 'unlabelled' WHEN alert_date < DATE '2024-11-01' THEN 'train' ELSE 'test' END AS split,
    label
FROM labelled
