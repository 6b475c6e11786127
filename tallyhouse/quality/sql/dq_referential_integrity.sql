WITH children (check_name, reference) AS (
    SELECT 'accounts_customers', customer_id::TEXT FROM accounts
    UNION ALL SELECT 'contacts_customers', customer_id FROM crm WHERE record_type = 'contact'
    UNION ALL SELECT 'scores_customers', customer_id FROM risk_records WHERE record_type = 'credit_score'
    UNION ALL SELECT 'alerts_customers', customer_id FROM alerts
    UNION ALL SELECT 'transactions_accounts', account_id FROM transactions
    UNION ALL SELECT 'interactions_contacts', contact_id FROM crm WHERE record_type = 'interaction'
    UNION ALL SELECT 'accounts_products', product_id FROM accounts
    UNION ALL SELECT 'payments_schemes', scheme_id FROM payments
    UNION ALL SELECT 'ledger_chart', account_code FROM ledger
    UNION ALL SELECT 'ledger_cost_centres', cost_centre_code FROM ledger
), parents (parent, id) AS (
    SELECT 'customer', customer_id::TEXT FROM customers
    UNION SELECT 'account', account_id FROM accounts
    UNION SELECT record_type, record_id FROM crm WHERE record_type = 'contact'
    UNION SELECT ref_type, if(ref_type IN ('product', 'scheme'), ref_id::TEXT, code) FROM reference_data
)
SELECT check_name, count(reference) AS rows_checked, count(reference) FILTER (id IS NULL) AS orphan_rows,
    count(DISTINCT reference) FILTER (id IS NULL) AS missing_keys, orphan_rows = 0 AS passed
FROM (
    VALUES ('accounts_customers', 'customer'), ('contacts_customers', 'customer'), ('scores_customers', 'customer'),
        ('alerts_customers', 'customer'), ('transactions_accounts', 'account'), ('interactions_contacts', 'contact'),
        ('accounts_products', 'product'), ('payments_schemes', 'scheme'), ('ledger_chart', 'gl_account'),
        ('ledger_cost_centres', 'cost_centre')
) checks (check_name, parent)
LEFT JOIN children USING (check_name) LEFT JOIN parents p ON p.parent = checks.parent AND id = reference
GROUP BY check_name
