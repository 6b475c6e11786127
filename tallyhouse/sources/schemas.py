"""Schemas and allowed values for the source feeds. The first column of each feed is its record key.

Feeds are stored as delivered, so jobs must account for the following:

- Customers and accounts arrive as full extracts. The latest is the current state; keys missing from it are deleted.
- Transactions, ledger lines, collections and CRM records may be redelivered. Rows that share an id are duplicates.
- Alerts arrive once per change, possibly out of order. The row with the latest ``updated_at`` is the current state.
"""

TRANSACTIONS_SCHEMA = """
    txn_id bigint, account_id bigint, txn_date date, txn_timestamp timestamp_ntz, value_date date,
    amount decimal(15,2), currency string, txn_type string, description string,
    counterparty_name string, counterparty_account string, counterparty_sort_code string,
    channel string, reference string, status string, ingested_at timestamp_ntz"""

CUSTOMERS_SCHEMA = """
    customer_id bigint, extract_date date, customer_ref string, customer_type string,
    full_name string, first_name string, last_name string, date_of_birth date, nationality string,
    ni_number string, phone_mobile string, email string, kyc_status string, kyc_verified_date date,
    risk_rating string, customer_segment string, is_active boolean, onboarded_date date, closed_date date,
    addresses array<struct<
        address_id: bigint, address_type: string, line1: string, city: string, postcode: string,
        is_primary: boolean, valid_from: date, valid_to: date>>,
    ingested_at timestamp_ntz"""

ACCOUNTS_SCHEMA = """
    account_id bigint, extract_date date, customer_id bigint, product_id bigint,
    account_number string, sort_code string, account_name string, status string, currency string,
    credit_limit decimal(15,2), overdraft_limit decimal(15,2), opening_balance decimal(15,2),
    opened_date date, closed_date date, ingested_at timestamp_ntz"""

LEDGER_SCHEMA = """
    entry_id bigint, journal_id string, batch_id string, entry_date date, posting_date date,
    account_code string, cost_centre_code string, debit_amount decimal(15,2),
    credit_amount decimal(15,2), currency string, description string, source_system string,
    source_reference string, reversal_of bigint, is_manual boolean, ingested_at timestamp_ntz"""

PAYMENTS_SCHEMA = """
    payment_id bigint, record_type string, account_id bigint, scheme_id bigint,
    payment_ts timestamp_ntz, amount decimal(15,2), currency string, counterparty_name string,
    reference string, payment_type string, status string, settlement_date date,
    failure_reason string, resolution_status string, ingested_at timestamp_ntz"""

MANDATES_SCHEMA = """
    mandate_id bigint, mandate_type string, account_id bigint, payee_name string, originator_id string,
    reference string, amount decimal(15,2), currency string, frequency string, start_date date, end_date date,
    status string, status_date date, ingested_at timestamp_ntz"""

COLLECTIONS_SCHEMA = """
    collection_id bigint, mandate_id bigint, collection_date date, amount decimal(15,2), status string,
    ingested_at timestamp_ntz"""

ALERTS_SCHEMA = """
    alert_id bigint, customer_id bigint, alert_date timestamp_ntz, alert_type string, rule_id string,
    trigger_amount decimal(15,2), trigger_details string, risk_score decimal(5,2), status string,
    assigned_to string, resolution_date timestamp_ntz, updated_at timestamp_ntz, ingested_at timestamp_ntz"""

RISK_SCHEMA = """
    record_id bigint, record_type string, customer_id bigint, record_date date,
    ingested_at timestamp_ntz, status string, score_value int, is_current boolean,
    overall_risk string, pep_status boolean, adverse_media boolean, list_checked string,
    product_id bigint, requested_amount decimal(15,2), term_months int, employment_status string,
    annual_income decimal(15,2), affordability_ratio decimal(5,2), closed_date date"""

CRM_SCHEMA = """
    record_id bigint, record_type string, customer_id bigint, record_ts timestamp_ntz,
    ingested_at timestamp_ntz, contact_name string, email_primary string, preferred_channel string,
    relationship_manager string, assigned_branch string, contact_id bigint, channel string,
    category string, notes string, resolved boolean, duration_seconds int,
    sentiment_score decimal(3,2), severity string, status string, resolution_date date,
    compensation_amount decimal(10,2), consent_type string, is_consented boolean,
    withdrawal_date timestamp_ntz"""

TREASURY_SCHEMA = """
    record_id bigint, record_type string, record_date date, ingested_at timestamp_ntz, status string,
    currency string, asset_class string, nominal_value decimal(18,2), market_value decimal(18,2),
    direction string, counterparty string, principal_amount decimal(18,2),
    interest_rate decimal(8,6), term_days int, report_code string, regulator string,
    frequency string, submission_deadline date, actual_submission timestamp_ntz"""

REFERENCE_DATA_SCHEMA = """
    ref_id bigint, ref_type string, code string, name string, category string, subcategory string,
    parent_code string, is_active boolean, ref_date date, interest_rate decimal(6,4),
    max_amount decimal(15,2), risk_weight decimal(5,2), city string, name_regex string,
    rates array<struct<rate_date: date, spot_rate: decimal(12,6)>>"""

CATALOG_SCHEMA = """
    entry_id bigint, entry_type string, name string, description string, domain string,
    tags array<string>, last_modified timestamp_ntz,
    dataset_columns array<struct<name: string, tags: array<string>>>,
    edges array<struct<upstream: string, downstream: string, transformation: string, schedule: string, sla: string>>,
    owner_role string, targets array<string>, dataset string, status string, severity string"""

COUNTRIES_SCHEMA = "country_id bigint, country_code string, country_name string, risk_level string, rated_date date"

RESIDENCES_SCHEMA = """
    residence_id bigint, customer_id bigint, country_id bigint, residence_type string, valid_from date, valid_to date,
    ingested_at timestamp_ntz"""

TRIPLES_SCHEMA = "subj string, pred string, obj string, is_literal boolean, lang string, source_file string"

# Each feed is a Parquet file or directory named <feed>.parquet.
FEED_SCHEMAS = {
    "bank_transactions": TRANSACTIONS_SCHEMA,
    "bank_customers": CUSTOMERS_SCHEMA,
    "bank_accounts": ACCOUNTS_SCHEMA,
    "gl_entries": LEDGER_SCHEMA,
    "payments": PAYMENTS_SCHEMA,
    "payment_mandates": MANDATES_SCHEMA,
    "mandate_collections": COLLECTIONS_SCHEMA,
    "aml_alerts": ALERTS_SCHEMA,
    "risk_records": RISK_SCHEMA,
    "crm_records": CRM_SCHEMA,
    "treasury_records": TREASURY_SCHEMA,
    "customer_residences": RESIDENCES_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
    "reference_data": REFERENCE_DATA_SCHEMA,
    "catalog_entries": CATALOG_SCHEMA,
    "ontology_triples": TRIPLES_SCHEMA,
}
FEEDS_WITH_DUPLICATES = (
    "bank_transactions",
    "gl_entries",
    "crm_records",
    "mandate_collections",
)

# Data types for reported sums and ratios. Casting to them rounds half away from zero, matching the bank's reports.
MONEY_TYPE = "decimal(18,2)"
RATIO_TYPE = "decimal(24,4)"

# Allowed values for coded columns, as declared by the source systems.
TRANSACTION_TYPES = (
    "direct_debit",
    "standing_order",
    "faster_payment",
    "bacs",
    "chaps",
    "card_payment",
    "atm_withdrawal",
    "interest",
    "fee",
    "transfer_in",
    "transfer_out",
    "salary",
    "loan_repayment",
    "mortgage_payment",
)
TRANSACTION_CHANNELS = ("online", "mobile", "branch", "atm", "phone", "api", "batch")
TRANSACTION_STATUSES = ("pending", "completed", "failed", "reversed", "disputed")

KYC_STATUSES = ("pending", "verified", "enhanced_due_diligence", "expired", "failed")
RISK_RATINGS = ("low", "standard", "medium", "high", "pep", "sanctioned")
LOWEST_SCORE, HIGHEST_SCORE = 0, 999

ACCOUNT_STATUSES = ("active", "dormant", "frozen", "closed", "in_arrears", "default")
ARREARS_STATUSES = ("in_arrears", "default")

LOAN_CATEGORIES = ("personal_loan", "mortgage", "business_loan")
LENDING_CATEGORIES = (*LOAN_CATEGORIES, "credit_card")

PAYMENT_TYPES = ("single", "bulk", "standing_order", "direct_debit_collection")
INSTRUCTION_STATUSES = (
    "pending",
    "processing",
    "sent",
    "settled",
    "rejected",
    "returned",
    "cancelled",
)
FAILURE_REASONS = (
    "insufficient_funds",
    "invalid_account",
    "invalid_sort_code",
    "account_closed",
    "beneficiary_deceased",
    "sanctions_block",
    "amount_limit_exceeded",
    "duplicate_payment",
    "technical_error",
    "refer_to_drawer",
)
RECEIPT_STATUSES = ("received", "applied", "returned", "held")

INTERACTION_CHANNELS = (
    "phone_inbound",
    "phone_outbound",
    "email_inbound",
    "email_outbound",
    "branch_visit",
    "webchat",
    "app_message",
    "letter",
)
INTERACTION_CATEGORIES = (
    "enquiry",
    "complaint",
    "service_request",
    "product_enquiry",
    "account_maintenance",
    "dispute",
    "feedback",
    "outbound_campaign",
)
COMPLAINT_SEVERITIES = ("low", "medium", "high", "critical")
COMPLAINT_STATUSES = (
    "open",
    "investigating",
    "resolved",
    "escalated",
    "referred_to_fos",
    "closed",
)

CASE_STATUSES = (
    "open",
    "investigating",
    "pending_sar",
    "sar_filed",
    "closed_no_action",
    "closed_action_taken",
)
SCREENING_STATUSES = ("clear", "potential_match", "confirmed_match", "false_positive")
APPLICATION_STATUSES = ("approved", "declined", "referred", "withdrawn", "pending")
ASSESSMENT_RISK_LEVELS = ("low", "medium", "high", "very_high", "unacceptable")
