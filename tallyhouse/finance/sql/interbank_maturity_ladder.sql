WITH bands (from_day, to_day) AS (VALUES (1, 1), (2, 7), (8, 30), (31, 90), (91, 180), (181, 365), (366, 9999999)),
ladder AS (
    SELECT currency, from_day, count(*) AS deals,
        coalesce(sum(principal_amount) FILTER (direction = 'lend'), 0) AS lent,
        coalesce(sum(principal_amount) FILTER (direction = 'borrow'), 0) AS borrowed
    FROM treasury_records JOIN bands ON record_date + term_days - DATE '2024-12-31' BETWEEN from_day AND to_day
    WHERE record_type = 'interbank' AND record_date <= DATE '2024-12-31'
        AND (direction = 'lend' AND status = 'defaulted') IS NOT TRUE
    GROUP BY ALL
)
SELECT *, lent - borrowed AS net_inflow,
    sum(lent - borrowed) OVER (PARTITION BY currency ORDER BY from_day) AS cumulative_gap
FROM ladder
