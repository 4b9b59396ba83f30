"""DDL schemas for the input tables and the sales tables derived from them."""

TENANT_CONFIG_SCHEMA = "tenant string, route_order int, countries string"

SALES_FIELDS = (
    "country string, customer_id bigint, source_customer_id string, bill_number bigint, "
    "bill_date date, amount decimal(18,2), units decimal(18,2)"
)
OPTIONAL_SALES_FIELDS = ("source_customer_id", "units")
INVOICE_LINES_SCHEMA = f"tenant string, {SALES_FIELDS}, loaded_at timestamp_ntz"

_TOTAL_FIELDS = "amount decimal(38,2), units decimal(38,2)"
INVOICES_SCHEMA = f"country string, customer_id bigint, bill_number bigint, bill_date date, {_TOTAL_FIELDS}"
CUSTOMER_DAYS_SCHEMA = (
    f"country string, customer_id bigint, bill_date date, {_TOTAL_FIELDS}"
)

BILLING_FILES_SCHEMA = "file_id bigint, tenant string, file_name string, landed_at timestamp_ntz, content string"

_CONTACT_FIELDS = "contact_id bigint, tenant string, country string"
SCORED_FIELDS = (
    "email_sent bigint, email_opened bigint, meeting_invited bigint, meeting_attended bigint, "
    "webinar_invited bigint, webinar_attended bigint, module_started bigint, remote_calls bigint, "
    "face_to_face_app bigint, label int, execution_date date, model_version string"
)
BASELINE_FIELDS = (
    "email_sent bigint, meeting_invited bigint, webinar_invited bigint, module_started bigint, "
    "remote_calls bigint, face_to_face_app bigint, email_engagement double, "
    "meeting_engagement double, event_engagement double, learning_engagement double"
)
SCORED_CONTACTS_SCHEMA = f"{_CONTACT_FIELDS}, {SCORED_FIELDS}"
BASELINE_CONTACTS_SCHEMA = f"{_CONTACT_FIELDS}, {BASELINE_FIELDS}"

CARD_FEATURES = (*(f"v{i}" for i in range(1, 11)), "amount")
_CARD_FIELDS = ", ".join(f"{name} double" for name in CARD_FEATURES)
CARD_TRANSACTIONS_SCHEMA = f"row_id bigint, elapsed bigint, {_CARD_FIELDS}, label int"
CARD_FEED_SCHEMA = f"txn_id bigint, occurred_at timestamp_ntz, received_at timestamp_ntz, {_CARD_FIELDS}"

TABLE_SCHEMAS = {
    "tenant_config": TENANT_CONFIG_SCHEMA,
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "billing_files": BILLING_FILES_SCHEMA,
    "engagement_current": SCORED_CONTACTS_SCHEMA,
    "engagement_history": SCORED_CONTACTS_SCHEMA,
    "engagement_baseline": BASELINE_CONTACTS_SCHEMA,
    "card_transactions": CARD_TRANSACTIONS_SCHEMA,
    "card_feed": CARD_FEED_SCHEMA,
}
