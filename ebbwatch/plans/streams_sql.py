"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from ebbwatch.plans.billing_sql import RECORDS_CTE
from ebbwatch.plans.drift_sql import DAILY_CARD_DRIFT_CTE
from ebbwatch.plans.sales_sql import PURCHASE_HISTORY_CTE, OWNED_LINES_CTE
from ebbwatch.plans.segments_sql import SEGMENT_NAME_EXPR, build_segment_evaluation_cte

BILLING_FILE_TOTALS = f"""
WITH {OWNED_LINES_CTE}, {RECORDS_CTE}
SELECT tenant, country, bill_date, count(*) AS line_count, coalesce(sum(amount), 0) AS amount,
       coalesce(sum(units), 0) AS units
FROM accepted SEMI JOIN listed USING (tenant, country)
WHERE bill_date IS NOT NULL AND file_id IN (SELECT original FROM originals) GROUP BY 1, 2, 3"""

INVOICE_TOTALS = f"""
WITH {OWNED_LINES_CTE}
SELECT country, customer_id, bill_number, max(bill_date) AS bill_date,
       coalesce(sum(amount), 0) AS amount, coalesce(sum(units), 0) AS units,
       count(*) AS line_count, max(loaded_at) AS last_loaded_at
FROM owned WHERE customer_id IS NOT NULL AND bill_number IS NOT NULL AND bill_date IS NOT NULL
GROUP BY 1, 2, 3"""

CUSTOMER_SUMMARY = f"""
{PURCHASE_HISTORY_CTE}
SELECT customer_id, last_purchase_date, frequency, recency, tenure, monetary_value
FROM rfm JOIN rhythm USING (customer_id)"""

SEGMENT_HEALTH_BY_DATE = f"""
{build_segment_evaluation_cte("execution_date", "engagement_history")}
SELECT grp AS execution_date, * EXCLUDE (grp) FROM health"""

LATEST_CONTACT_SEGMENTS = f"""
SELECT contact_id, {SEGMENT_NAME_EXPR} AS segment, model_version,
       min(execution_date) OVER (PARTITION BY contact_id) AS first_scored,
       execution_date AS last_scored
FROM engagement_history
QUALIFY row_number()
  OVER (PARTITION BY contact_id ORDER BY execution_date DESC, segment, model_version) = 1"""

DAILY_CARD_DRIFT = f"""
{DAILY_CARD_DRIFT_CTE}
SELECT grp AS payment_date, feature, sum(q_count)::BIGINT AS n_current,
       sum(if(value < smallest OR value > largest, q_count, 0))::BIGINT AS out_of_range, kl
FROM counts LEFT JOIN ranges USING (grp, feature) LEFT JOIN divergences USING (grp, feature)
GROUP BY grp, feature, kl"""
