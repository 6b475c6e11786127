WITH labelled AS (
    SELECT *, CASE status WHEN 'declined' THEN 0 WHEN 'approved' THEN 1 END AS label
    FROM risk_records WHERE record_type = 'application'
)
SELECT record_id,
    CASE WHEN label IS NULL THEN 'unlabelled' WHEN record_date < '2024-10-01' THEN 'train' ELSE 'test' END AS split,
    label
FROM labelled
