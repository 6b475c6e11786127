WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([m.account_id, payee.account_id]) AS one, unnest([payee.account_id, m.account_id]) AS other
    FROM customer_movements m
    JOIN accounts payee ON account_number = counterparty_account AND sort_code = counterparty_sort_code
    WHERE amount <= -1000 AND payee.account_id <> m.account_id
), labels (account_id, label) AS (
    SELECT one, one FROM links GROUP BY one HAVING one < min(other)
    UNION SELECT other, label FROM labels JOIN links ON one = account_id WHERE label < other
), members AS (
    SELECT account_id, customer_id, min(label) AS network_id FROM labels JOIN accounts USING (account_id) GROUP BY ALL
)
SELECT *, count(*) OVER network AS network_size,
    count(DISTINCT customer_id) FILTER (customer_id IN (SELECT customer_id FROM aml_alerts)) OVER network
        AS alerted_customers
FROM members WINDOW network AS (PARTITION BY network_id)
