SELECT entry_date AS report_date, account_code AS gl_account_code, cost_centre_code, category, subcategory,
    sum(net) AS amount, sum(if(category = 'revenue', -net, net)) AS presentation_amount, 'GBP' AS currency
FROM ledger JOIN chart USING (account_code)
WHERE category IN ('revenue', 'expense')
GROUP BY entry_date, account_code, cost_centre_code, category, subcategory
