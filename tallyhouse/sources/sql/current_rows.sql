-- One row per thing: the newest extracts, feeds without repeats, and the latest version of each alert.
-- Unlike the jobs, the statements take for granted that codes and dataset names are unique.
customers AS (FROM bank_customers WHERE extract_date = (SELECT max(extract_date) FROM bank_customers)),
accounts AS (FROM bank_accounts WHERE extract_date = (SELECT max(extract_date) FROM bank_accounts)),
transactions AS (SELECT DISTINCT * FROM bank_transactions),
movements AS (FROM transactions WHERE status = 'completed'),
customer_movements AS (SELECT m.*, a.customer_id FROM movements m JOIN accounts a USING (account_id)),
ledger AS (SELECT DISTINCT *, debit_amount - credit_amount AS net FROM gl_entries),
crm AS (SELECT DISTINCT * FROM crm_records),
alerts AS (SELECT DISTINCT ON (alert_id) * FROM aml_alerts ORDER BY updated_at DESC),
current_scores AS (
    SELECT DISTINCT ON (customer_id) * FROM risk_records
    WHERE record_type = 'credit_score' AND is_current ORDER BY record_date DESC, record_id DESC
),
latest_assessments AS (
    SELECT DISTINCT ON (customer_id) * FROM risk_records
    WHERE record_type = 'assessment' ORDER BY record_date DESC, record_id DESC
),
products AS (
    SELECT ref_id AS product_id, code AS product_code, name AS product_name, category AS product_category
    FROM reference_data WHERE ref_type = 'product'
),
chart AS (
    SELECT code AS account_code, category, subcategory, risk_weight FROM reference_data WHERE ref_type = 'gl_account'
),
schemes AS (SELECT ref_id AS scheme_id, code AS scheme_code FROM reference_data WHERE ref_type = 'scheme'),
year_end_accounts AS (
    SELECT a.*, opening_balance + (
        SELECT coalesce(sum(amount), 0) FROM movements m
        WHERE m.account_id = a.account_id AND txn_date <= DATE '2024-12-31'
    ) AS balance
    FROM accounts a
),
datasets AS (FROM catalog_entries WHERE entry_type = 'dataset'),
lineage AS (
    FROM (SELECT unnest(edges, recursive := true) FROM catalog_entries WHERE entry_type = 'flow')
    WHERE upstream IS NOT NULL AND downstream IS NOT NULL
),
triples AS (SELECT DISTINCT subj, pred, obj FROM ontology_triples)
