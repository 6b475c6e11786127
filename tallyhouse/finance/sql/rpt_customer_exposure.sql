WITH tier1 AS (
    SELECT cet1_capital + at1_capital AS capital FROM {{rpt_regulatory_capital}} WHERE report_date = DATE '2024-12-28'
), positions AS (
    SELECT customer_id, sum(greatest(balance, 0)) AS total_credit_balance,
        sum(greatest(-balance, 0)) AS total_debit_balance,
        coalesce(sum(greatest(coalesce(credit_limit, 0) + coalesce(overdraft_limit, 0) + least(balance, 0), 0))
            FILTER (status = 'active'), 0) AS undrawn_amount
    FROM customers LEFT JOIN (FROM year_end_accounts SEMI JOIN products USING (product_id)) USING (customer_id)
    GROUP BY customer_id
)
SELECT positions.*, total_debit_balance + undrawn_amount AS exposure,
    CASE WHEN capital > 0 THEN (exposure * 100)::DOUBLE / capital::DOUBLE END AS capital_pct,
    exposure > 0 AND exposure * 10 >= capital AS is_large
FROM positions, tier1
