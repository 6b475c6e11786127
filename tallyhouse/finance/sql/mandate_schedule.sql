WITH periods (frequency, days, months) AS (
    VALUES ('weekly', 7, 0), ('fortnightly', 14, 0), ('monthly', 0, 1), ('quarterly', 0, 3), ('annually', 0, 12)
), dates AS (
    SELECT *, (start_date + to_months(months * n::INT) + to_days(days * n::INT))::DATE AS due
    FROM (
        SELECT *, unnest(range(greatest(DATE '2024-12-31' - start_date, 0) // (days + 28 * months) + 2)) AS n
        FROM payment_mandates JOIN periods USING (frequency)
    )
), dues AS (
    SELECT mandate_id, due, due BETWEEN DATE '2024-07-01' AND DATE '2024-12-28' AS is_checked, EXISTS (
        FROM mandate_collections c
        WHERE c.mandate_id = dates.mandate_id AND c.status = 'collected' AND collection_date BETWEEN due AND due + 3
    ) AS is_met
    FROM dates WHERE (end_date IS NULL OR due <= end_date) AND (status = 'active' OR due < status_date)
)
SELECT mandate_id, mandate_type, account_id, min(due) FILTER (due > DATE '2024-12-31') AS next_collection_date,
    count(*) FILTER (is_checked) AS due_count,
    coalesce(list(due ORDER BY due) FILTER (is_checked AND NOT is_met), []) AS missed_dates,
    (count(*) FILTER (is_checked AND NOT is_met) * amount)::DECIMAL(18, 2) AS missed_amount
FROM payment_mandates LEFT JOIN dues USING (mandate_id)
GROUP BY mandate_id, mandate_type, account_id, amount
