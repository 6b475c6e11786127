SELECT 'staging' AS layer, stg_table AS table_name, count(source_id) AS row_count
FROM (
    VALUES ('stg_customers'), ('stg_accounts'), ('stg_transactions'), ('stg_contacts'), ('stg_interactions'),
        ('stg_credit_scores'), ('stg_aml_alerts'), ('stg_risk_assessments'), ('stg_gl_entries')
) names (stg_table)
LEFT JOIN {{staging_load}} USING (stg_table) GROUP BY stg_table
UNION ALL SELECT 'core', 'dim_date', DATE '2027-01-01' - DATE '2020-01-01'
UNION ALL SELECT 'core', 'dim_product', count(*) FROM products
UNION ALL SELECT 'core', 'dim_customer', count(*) FROM {{dim_customer}}
UNION ALL SELECT 'core', 'dim_account', count(*) FROM {{dim_account}}
UNION ALL SELECT 'core', 'dim_geography', count(*) FROM {{dim_geography}}
UNION ALL SELECT 'core', 'fact_transactions', count(*) FROM {{fact_transactions}}
UNION ALL SELECT 'core', 'fact_gl_entries', count(*) FROM {{fact_gl_entries}}
UNION ALL SELECT 'core', 'bridge_customer_account', count(*) FROM {{bridge_customer_account}}
UNION ALL SELECT 'reporting', 'rpt_customer_360', count(*) FROM {{rpt_customer_360}}
UNION ALL SELECT 'reporting', 'rpt_daily_pnl', count(*) FROM {{rpt_daily_pnl}}
UNION ALL SELECT 'reporting', 'rpt_aml_summary', count(*) FROM {{rpt_aml_summary}}
UNION ALL SELECT 'reporting', 'rpt_product_performance', count(*) FROM {{rpt_product_performance}}
UNION ALL SELECT 'reporting', 'rpt_liquidity_coverage', count(*) FROM {{rpt_liquidity_coverage}}
UNION ALL SELECT 'reporting', 'rpt_regulatory_capital', count(*) FROM {{rpt_regulatory_capital}}
UNION ALL SELECT 'reporting', 'rpt_arrears_ageing', count(*) FROM {{rpt_arrears_ageing}}
