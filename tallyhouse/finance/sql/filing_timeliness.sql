SELECT regulator, frequency, count(*) AS filings,
    count(*) FILTER (actual_submission::DATE <= submission_deadline) AS on_time,
    count(*) FILTER (actual_submission::DATE > submission_deadline) AS late,
    count(*) FILTER (actual_submission IS NULL AND submission_deadline < DATE '2024-12-31') AS missing,
    filings - on_time - late - missing AS not_due,
    if(late > 0, max(actual_submission::DATE - submission_deadline), NULL)::INT AS max_days_late,
    100 * on_time / nullif(on_time + late + missing, 0) AS on_time_pct
FROM treasury_records WHERE record_type = 'filing' AND submission_deadline IS NOT NULL
GROUP BY regulator, frequency
