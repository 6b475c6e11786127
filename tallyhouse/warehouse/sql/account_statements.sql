WITH lines AS (
    SELECT account_id, date_trunc('month', txn_date)::DATE AS month, amount,
        sum(amount) OVER (PARTITION BY account_id ORDER BY txn_date, txn_timestamp, txn_id) AS moved
    FROM movements
), months AS (
    SELECT account_id, make_date(2024, month_no, 1) AS statement_month, customer_id, opening_balance,
        greatest(opened_date, statement_month) <= least(closed_date, last_day(statement_month)) AS was_open
    FROM accounts, range(7, 13) AS calendar (month_no)
), opened AS (
    SELECT *, opening_balance + (
        SELECT coalesce(sum(amount), 0) FROM lines l WHERE l.account_id = m.account_id AND month < statement_month
    ) AS brought_forward
    FROM months m
)
SELECT o.account_id, statement_month, customer_id, brought_forward, count(amount) AS line_count,
    sum(greatest(amount, 0)) AS paid_in, sum(greatest(-amount, 0)) AS paid_out,
    brought_forward + coalesce(sum(amount), 0) AS carried_forward,
    least(brought_forward, min(opening_balance + moved)) AS lowest_balance
FROM opened o LEFT JOIN lines l ON l.account_id = o.account_id AND month = statement_month
WHERE was_open OR amount IS NOT NULL
GROUP BY o.account_id, statement_month, customer_id, brought_forward
