WITH lists (rule, allowed) AS (
    VALUES ('instruction.payment_type', ['single', 'bulk', 'standing_order', 'direct_debit_collection']),
        ('instruction.status', ['pending', 'processing', 'sent', 'settled', 'rejected', 'returned', 'cancelled']),
        ('instruction.failure_reason', ['insufficient_funds', 'invalid_account', 'invalid_sort_code', 'account_closed',
            'beneficiary_deceased', 'sanctions_block', 'amount_limit_exceeded', 'duplicate_payment', 'technical_error',
            'refer_to_drawer']),
        ('receipt.status', ['received', 'applied', 'returned', 'held']),
        ('interaction.channel', ['phone_inbound', 'phone_outbound', 'email_inbound', 'email_outbound', 'branch_visit',
            'webchat', 'app_message', 'letter']),
        ('interaction.category', ['enquiry', 'complaint', 'service_request', 'product_enquiry', 'account_maintenance',
            'dispute', 'feedback', 'outbound_campaign']),
        ('complaint.severity', ['low', 'medium', 'high', 'critical']),
        ('complaint.status', ['open', 'investigating', 'resolved', 'escalated', 'referred_to_fos', 'closed']),
        ('aml_case.status',
            ['open', 'investigating', 'pending_sar', 'sar_filed', 'closed_no_action', 'closed_action_taken']),
        ('screening.status', ['clear', 'potential_match', 'confirmed_match', 'false_positive']),
        ('application.status', ['approved', 'declined', 'referred', 'withdrawn', 'pending']),
        ('assessment.overall_risk', ['low', 'medium', 'high', 'very_high', 'unacceptable'])
), cells (rule, value) AS (
    SELECT 'instruction.payment_type', payment_type FROM payments WHERE record_type = 'instruction'
    UNION ALL SELECT record_type || '.status', status FROM payments WHERE record_type IN ('instruction', 'receipt')
    UNION ALL SELECT record_type || '.failure_reason', failure_reason FROM payments WHERE status = 'rejected'
    UNION ALL SELECT record_type || '.channel', channel FROM crm
    UNION ALL SELECT record_type || '.category', category FROM crm
    UNION ALL SELECT record_type || '.severity', severity FROM crm
    UNION ALL SELECT 'complaint.status', status FROM crm WHERE record_type = 'complaint'
    UNION ALL SELECT record_type || '.status', status FROM risk_records
        WHERE record_type IN ('aml_case', 'screening', 'application')
    UNION ALL SELECT record_type || '.overall_risk', overall_risk FROM risk_records
)
SELECT lists.rule, count(cells.rule) AS rows_checked, count(cells.rule) - count(value) AS null_rows,
    count(*) FILTER (NOT list_contains(allowed, value)) AS unlisted_rows, null_rows + unlisted_rows = 0 AS passed
FROM lists LEFT JOIN cells ON cells.rule = lists.rule GROUP BY lists.rule
