"""Every query that has a SQL form gives the same columns, types and rows as that SQL."""

from functools import partial

import pytest

from ebbwatch.plans import (
    billing,
    billing_sql,
    churn,
    churn_sql,
    drift,
    drift_sql,
    sales,
    sales_sql,
    segments,
    segments_sql,
    streams,
    streams_sql,
)
from ebbwatch.runtime import run_in_parallel
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    sales.tenant_ownership_audit: sales_sql.TENANT_OWNERSHIP_AUDIT,
    sales.sales_source_profile: sales_sql.SALES_SOURCE_PROFILE,
    sales.invoice_rollup: sales_sql.INVOICE_ROLLUP,
    sales.daily_sales: sales_sql.DAILY_SALES,
    sales.customer_source_ids: sales_sql.CUSTOMER_SOURCE_IDS,
    sales.late_line_restatement: sales_sql.LATE_LINE_RESTATEMENT,
    sales.observation_window: sales_sql.OBSERVATION_WINDOW,
    sales.rfm_summary: sales_sql.RFM_SUMMARY,
    sales.last_seen: sales_sql.LAST_SEEN,
    sales.purchase_gaps: sales_sql.PURCHASE_GAPS,
    sales.purchase_cadence: sales_sql.PURCHASE_CADENCE,
    sales.customer_overdue_ratio: sales_sql.CUSTOMER_OVERDUE_RATIO,
    sales.monthly_sales: sales_sql.MONTHLY_SALES,
    sales.avg_monthly_sales: sales_sql.AVG_MONTHLY_SALES,
    sales.trailing_total: sales_sql.TRAILING_TOTAL,
    sales.monthly_breakup: sales_sql.MONTHLY_BREAKUP,
    sales.cohort_retention: sales_sql.COHORT_RETENTION,
    sales.customer_base_movement: sales_sql.CUSTOMER_BASE_MOVEMENT,
    sales.daily_sales_incremental_merge: sales_sql.DAILY_SALES_INCREMENTAL_MERGE,
    sales.rfm_summary_incremental_merge: sales_sql.RFM_SUMMARY_INCREMENTAL_MERGE,
    churn.churn_prepare_job: churn_sql.REPEAT_BUYER_SUMMARY,
    churn.churn_overlay_job: churn_sql.STORED_MODEL_REPORT,
    churn.churn_filter_funnel: churn_sql.CHURN_FILTER_FUNNEL,
    churn.churn_scores_stored_model: churn_sql.CHURN_SCORES_STORED_MODEL,
    churn.top_expected_buyers: churn_sql.TOP_EXPECTED_BUYERS,
    churn.expected_purchases_by_horizon: churn_sql.EXPECTED_PURCHASES_BY_HORIZON,
    churn.churn_score_backfill: churn_sql.CHURN_SCORE_BACKFILL,
    churn.revenue_at_risk: churn_sql.REVENUE_AT_RISK,
    churn.top_customers_at_risk: churn_sql.TOP_CUSTOMERS_AT_RISK,
    churn.customer_priority_buckets: churn_sql.CUSTOMER_PRIORITY_BUCKETS,
    churn.churn_scores_upsert: churn_sql.CURRENT_CHURN_SCORES,
    churn.sales_at_risk_bridge: churn_sql.SALES_AT_RISK_BRIDGE,
    churn.month_close_reconciliation: churn_sql.LEDGER_CONTROL_TOTALS,
    billing.billing_files_load: billing_sql.ACCEPTED_RECORDS,
    billing.billing_files_audit: billing_sql.BILLING_FILES_AUDIT,
    billing.billing_rejection_reasons: billing_sql.BILLING_REJECTION_REASONS,
    billing.ledger_invoice_changes: billing_sql.LEDGER_INVOICE_CHANGES,
    drift.drift_histograms: drift_sql.DRIFT_HISTOGRAMS,
    drift.density_curves: drift_sql.DENSITY_CURVES,
    drift.drift_by_country: drift_sql.DRIFT_BY_COUNTRY,
    drift.drift_by_batch: drift_sql.DRIFT_BY_BATCH,
    segments.monitoring_report_job: segments_sql.MONITORING_REPORT,
    segments.engagement_source_profile: segments_sql.ENGAGEMENT_SOURCE_PROFILE,
    segments.batch_metadata: segments_sql.BATCH_METADATA,
    segments.engagement_features: segments_sql.ENGAGEMENT_FEATURES,
    segments.engagement_one_hot: segments_sql.ENGAGEMENT_ONE_HOT,
    segments.segment_counts: segments_sql.SEGMENT_COUNTS,
    segments.segment_profile: segments_sql.SEGMENT_PROFILE,
    segments.segment_status: segments_sql.SEGMENT_STATUS,
    segments.segment_health_by_country: segments_sql.SEGMENT_HEALTH_BY_COUNTRY,
    segments.missing_segments_by_country: segments_sql.MISSING_SEGMENTS_BY_COUNTRY,
    segments.model_health_by_batch: segments_sql.MODEL_HEALTH_BY_BATCH,
    segments.segment_indicator_matrix: segments_sql.SEGMENT_INDICATOR_MATRIX,
    segments.indicator_coverage: segments_sql.INDICATOR_COVERAGE,
    segments.segment_silhouette: segments_sql.SEGMENT_SILHOUETTE,
    segments.segment_misfit_contacts: segments_sql.SEGMENT_MISFIT_CONTACTS,
    segments.silhouette_by_batch: segments_sql.SILHOUETTE_BY_BATCH,
    segments.segment_migration: segments_sql.SEGMENT_MIGRATION,
    streams.stream_billing_file_totals: streams_sql.BILLING_FILE_TOTALS,
    streams.stream_invoice_totals: streams_sql.INVOICE_TOTALS,
    streams.stream_customer_rfm: streams_sql.CUSTOMER_SUMMARY,
    streams.stream_segment_health: streams_sql.SEGMENT_HEALTH_BY_DATE,
    streams.stream_contact_segment_upsert: streams_sql.LATEST_CONTACT_SEGMENTS,
    streams.stream_card_drift: streams_sql.DAILY_CARD_DRIFT,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_its_sql(spark, sample_dir, awkward_dir, empty_dir, query):
    def check(data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])

    run_in_parallel(
        spark,
        [partial(check, folder) for folder in (sample_dir, awkward_dir, empty_dir)],
    )
