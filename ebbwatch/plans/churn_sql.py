"""DuckDB SQL for the stored-model churn queries. Queries that fit a model have no SQL equivalent."""

from ebbwatch.plans.billing_sql import BOOKED_LINES
from ebbwatch.plans.sales_sql import (
    CUSTOMER_SOURCE_IDS,
    PURCHASE_HISTORY_CTE,
    OWNED_LINES_CTE,
    build_purchase_history_cte,
)

# Compute scores with the published formulas, summing the hypergeometric series term by term.
_SCORES_CTE = """
inputs AS (
  SELECT *, 1.25::DOUBLE AS r, 36::DOUBLE AS alpha, 0.03::DOUBLE AS a, 0.6::DOUBLE AS b,
         frequency AS x, a + b + x - 1 AS c, horizon_weeks / (alpha + tenure + horizon_weeks) AS z,
         1 / (1 + a / (b + x - 1) * pow((alpha + tenure) / (alpha + recency), r + x)) AS alive
  FROM (SELECT *, unnest([4, 12, 26, 52]) AS horizon_weeks FROM rfm)
  WHERE frequency > 2 AND recency >= 12
), terms AS (
  SELECT cutoff, customer_id, horizon_weeks,
         product((r + x + j) * (b + x + j) / ((c + j) * (j + 1)) * z)
           OVER (PARTITION BY cutoff, customer_id, horizon_weeks ORDER BY j) AS term
  FROM (SELECT *, unnest(range(60 + 3 * horizon_weeks)) AS j FROM inputs)
), forecasts AS (
  SELECT *, 1 - alive AS churn_probability,
         alive * c / (a - 1) * (1 - pow(1 - z, r + x) * series) AS expected_purchases
  FROM inputs JOIN (SELECT cutoff, customer_id, horizon_weeks, 1 + sum(term) AS series
                    FROM terms GROUP BY 1, 2, 3) USING (cutoff, customer_id, horizon_weeks)
), scores AS (
  SELECT cutoff, customer_id, frequency, recency, tenure, churn_probability, expected_purchases,
         (expected_purchases > 1)::INT AS predicted_purchase
  FROM forecasts WHERE horizon_weeks = 12
)"""

_REPORT_CTE = f"""
{_SCORES_CTE}, report AS (
  SELECT cutoff, country, customer_id, source_customer_ids, frequency, recency, tenure,
         last_purchase_date, weeks_since_last, cadence_weeks, overdue_ratio, churn_probability,
         expected_purchases, predicted_purchase, NULL::VARCHAR AS value_priority,
         NULL::VARCHAR AS risk_priority, NULL::VARCHAR AS priority_bucket, avg_monthly_sale,
         breakup.* EXCLUDE (cutoff, customer_id),
         'ML_' || country || '_v2.0_01JAN2019_' || upper(strftime(last_day, '%-d%b%Y'))
           || '_PP_12Weeks' AS model_version
  FROM scores JOIN ({CUSTOMER_SOURCE_IDS}) USING (customer_id)
  JOIN (SELECT DISTINCT cutoff, country, last_day FROM daily) USING (cutoff, country)
  JOIN rhythm USING (cutoff, customer_id) JOIN lifetime USING (cutoff, customer_id)
  LEFT JOIN breakup USING (cutoff, customer_id)
  WHERE weeks_since_last <= 52
)"""

_EXPOSURE_CTE = f"""
{_SCORES_CTE}, exposure AS (
  SELECT *, sales_12m::DOUBLE * churn_probability AS sales_at_risk
  FROM (SELECT country, customer_id, sum(amount) AS sales_12m FROM last_year GROUP BY 1, 2)
  LEFT JOIN scores USING (customer_id)
)"""

REPEAT_BUYER_SUMMARY = (
    f"{PURCHASE_HISTORY_CTE} SELECT * EXCLUDE (cutoff) FROM rfm WHERE frequency > 0"
)

STORED_MODEL_REPORT = f"""
{PURCHASE_HISTORY_CTE}, {_REPORT_CTE}
SELECT * EXCLUDE (cutoff), TIMESTAMP '2025-01-15 06:00:00' AS execution_date FROM report"""

CHURN_FILTER_FUNNEL = f"""
{PURCHASE_HISTORY_CTE}, sizes AS (
  SELECT (SELECT count(*) FROM invoice_lines) AS delivered, (SELECT count(*) FROM owned) AS own,
         (SELECT count(*) FROM visible) AS closed,
         (SELECT coalesce(sum(line_count), 0)::BIGINT FROM invoices) AS keyed,
         (SELECT count(*) FROM invoices) AS bills,
         (SELECT count(*) FROM invoices WHERE amount > 0) AS positive,
         count(*) AS buyers, count(*) FILTER (frequency > 0) AS repeating,
         count(*) FILTER (frequency > 2 AND recency >= 12) AS eligible,
         count(*) FILTER (frequency > 2 AND recency >= 12 AND weeks_since_last <= 52) AS active
  FROM rfm JOIN rhythm USING (customer_id)
)
SELECT *, rows_in - rows_out AS dropped FROM (
  SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS stage_no,
         unnest(['owned', 'closed', 'keyed', 'positive', 'repeat', 'eligible', 'active']) AS stage,
         unnest([delivered, own, closed, bills, buyers, repeating, eligible]) AS rows_in,
         unnest([own, closed, keyed, positive, repeating, eligible, active]) AS rows_out
  FROM sizes)"""

CHURN_SCORES_STORED_MODEL = (
    f"{PURCHASE_HISTORY_CTE}, {_SCORES_CTE} SELECT * EXCLUDE (cutoff) FROM scores"
)

TOP_EXPECTED_BUYERS = f"""
{CHURN_SCORES_STORED_MODEL} ORDER BY expected_purchases DESC, customer_id LIMIT 5"""

EXPECTED_PURCHASES_BY_HORIZON = f"""
{PURCHASE_HISTORY_CTE}, {_SCORES_CTE}
SELECT customer_id, horizon_weeks, expected_purchases,
       expected_purchases * monetary_value AS expected_amount
FROM forecasts"""

_MONTHLY_CUTOFFS = [*(f"2024-{month:02}-01" for month in range(2, 13)), "2025-01-01"]

CHURN_SCORE_BACKFILL = f"""
{build_purchase_history_cte(*_MONTHLY_CUTOFFS, where="loaded_at::DATE <= cutoff")}, {_SCORES_CTE}
SELECT scores.* EXCLUDE (expected_purchases, predicted_purchase),
       earlier.churn_probability AS previous_probability
FROM scores LEFT JOIN scores AS earlier
  ON earlier.customer_id = scores.customer_id AND earlier.cutoff + INTERVAL 1 MONTH = scores.cutoff
"""

REVENUE_AT_RISK = f"""
{PURCHASE_HISTORY_CTE}, {_EXPOSURE_CTE}
SELECT country, count(*) AS customers, sum(sales_12m) AS sales_12m,
       count(churn_probability) AS scored_customers,
       coalesce(sum(sales_12m) FILTER (churn_probability IS NOT NULL), 0) AS scored_sales,
       coalesce(sum(sales_at_risk), 0) AS sales_at_risk
FROM exposure GROUP BY 1"""

TOP_CUSTOMERS_AT_RISK = f"""
{PURCHASE_HISTORY_CTE}, {_EXPOSURE_CTE}
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY sales_at_risk DESC, customer_id))::INT
         AS risk_rank,
       customer_id, last_purchase_date, sales_12m, churn_probability, sales_at_risk
FROM exposure JOIN rhythm USING (customer_id)
WHERE churn_probability IS NOT NULL QUALIFY risk_rank <= 20"""

CUSTOMER_PRIORITY_BUCKETS = f"""
{PURCHASE_HISTORY_CTE}, {_REPORT_CTE}, ranked AS (
  SELECT country, customer_id, coalesce(sales_12m, 0) AS sales, churn_probability,
         rank() OVER (PARTITION BY country ORDER BY sales DESC) - 1 AS above,
         count(*) OVER (PARTITION BY country) AS n
  FROM report
)
SELECT country, customer_id, sales AS sales_12m, churn_probability,
       CASE WHEN 3 * above < n THEN 'HIGH' WHEN 3 * above < 2 * n THEN 'MEDIUM' ELSE 'LOW' END
         AS value_priority,
       CASE WHEN churn_probability >= 2 / 3 THEN 'HIGH'
            WHEN churn_probability >= 1 / 3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_priority,
       value_priority || '_' || risk_priority AS priority_bucket
FROM ranked"""

CURRENT_CHURN_SCORES = f"""
{build_purchase_history_cte("2024-11-01", "2024-12-01", "2025-01-01")}, {_SCORES_CTE}
SELECT customer_id, min(cutoff) AS first_cutoff, max(cutoff) AS last_cutoff, count(*)::INT AS runs,
       arg_max(churn_probability, cutoff) AS churn_probability,
       arg_max(expected_purchases, cutoff) AS expected_purchases
FROM scores JOIN rhythm USING (cutoff, customer_id) WHERE weeks_since_last <= 52 GROUP BY 1"""


def build_report_cte(*cutoffs: str) -> str:
    """Build a WITH clause whose ``report`` CTE contains the stored-model report for each cutoff."""
    return f"{build_purchase_history_cte(*cutoffs)}, {_REPORT_CTE}"


def _build_delivered_report_sql(cutoff: str) -> str:
    return f"{build_report_cte(cutoff)} FROM report JOIN routes USING (country)"


STORED_MODEL_MOVEMENT = f"""
SELECT route_tenant AS tenant, country, customer_id,
       CASE WHEN earlier.cutoff IS NULL THEN 'entered' WHEN later.cutoff IS NULL THEN 'left'
            ELSE 'stayed' END AS movement,
       later.frequency, later.last_purchase_date, later.sales_12m, later.churn_probability,
       later.expected_purchases, earlier.sales_12m AS previous_sales_12m,
       earlier.churn_probability AS previous_churn_probability,
       earlier.expected_purchases AS previous_expected_purchases
FROM ({_build_delivered_report_sql("2025-01-01")}) AS earlier
FULL JOIN (WITH invoice_lines AS (FROM main.invoice_lines UNION ALL BY NAME ({BOOKED_LINES}))
           FROM ({_build_delivered_report_sql("2025-02-01")})) AS later
  USING (route_tenant, country, customer_id)"""

SALES_AT_RISK_BRIDGE = f"""
WITH priced AS (
  SELECT *, coalesce(previous_sales_12m::DOUBLE * previous_churn_probability, 0) AS before,
         coalesce(sales_12m::DOUBLE * churn_probability, 0) AS after,
         coalesce(sales_12m::DOUBLE * previous_churn_probability, 0) AS halfway
  FROM ({STORED_MODEL_MOVEMENT})
)
SELECT tenant, country, count(*) FILTER (movement = 'entered') AS entered_rows,
       count(*) FILTER (movement = 'left') AS left_rows,
       count(*) FILTER (movement = 'stayed') AS stayed_rows,
       coalesce(sum(previous_sales_12m), 0) AS previous_sales_12m,
       coalesce(sum(sales_12m), 0) AS sales_12m, sum(before) AS previous_at_risk,
       sum(if(movement = 'entered', after, 0)) AS from_entries,
       -sum(if(movement = 'left', before, 0)) AS from_exits,
       sum(if(movement = 'stayed', halfway - before, 0)) AS from_sales,
       sum(if(movement = 'stayed', after - halfway, 0)) AS from_probability, sum(after) AS at_risk
FROM priced GROUP BY 1, 2"""

# Expected totals for an error-free delivery: each line's outcome is derived from the ledger alone.
LEDGER_CONTROL_TOTALS = f"""
WITH {OWNED_LINES_CTE}, ledger AS (
  SELECT *, CASE WHEN route_order IS NULL THEN 'not_owned'
                 WHEN customer_id IS NULL OR bill_number IS NULL OR bill_date IS NULL
                   THEN 'incomplete'
                 WHEN bill_date >= DATE '2025-02-01' THEN 'open_month' END AS early_fate
  FROM (FROM invoice_lines UNION ALL BY NAME ({BOOKED_LINES}))
  LEFT JOIN listed USING (tenant, country)
), billed AS (
  SELECT *, CASE WHEN early_fate IS NULL AND sum(amount) OVER bill > 0
                 THEN max(bill_date) OVER bill END AS bought,
         date_trunc('week', bought)::DATE AS week
  FROM ledger WINDOW bill AS (PARTITION BY early_fate, country, customer_id, bill_number)
), buyers AS (
  SELECT customer_id, count(DISTINCT week) > 3 AND max(week) - min(week) >= 84 AS eligible,
         max(bought) AS last_bought, max(max(bought)) OVER () AS last_day
  FROM billed WHERE bought IS NOT NULL GROUP BY 1
)
SELECT country,
       CASE WHEN early_fate IS NOT NULL THEN early_fate
            WHEN bought IS NULL THEN 'no_purchase'
            WHEN date_diff('month', bought, last_day) >= 12 THEN 'before_window'
            WHEN NOT eligible THEN 'ineligible'
            WHEN last_day - last_bought > 364 THEN 'dormant' ELSE 'reported' END AS fate,
       count(DISTINCT customer_id) AS customers, count(*) AS lines,
       coalesce(sum(amount), 0) AS amount
FROM billed LEFT JOIN buyers USING (customer_id) GROUP BY 1, 2"""
