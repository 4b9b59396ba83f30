"""DuckDB SQL for the sales queries at the default run time, over views named after the tables."""

# CTEs for the tenant-country mapping, each country's destination tenant, and tenant-owned lines.
OWNED_LINES_CTE = """
listed AS (
  SELECT DISTINCT tenant, route_order, country
  FROM (SELECT *, unnest(string_split(countries, ' ')) AS country FROM tenant_config)
  WHERE country <> ''
), routes AS (
  SELECT country, first(tenant ORDER BY route_order, tenant) AS route_tenant
  FROM listed GROUP BY country
), owned AS (
  SELECT * FROM invoice_lines SEMI JOIN listed USING (tenant, country)
)"""

# Point-in-time invoices for each cutoff in the `visible` CTE, and the tables derived from them.
_DERIVED_TABLES_CTE = """
invoices_at AS (
  SELECT cutoff, country, customer_id, bill_number, max(bill_date) AS bill_date,
         coalesce(sum(amount), 0) AS amount, coalesce(sum(units), 0) AS units,
         count(*) AS line_count
  FROM visible WHERE customer_id IS NOT NULL AND bill_number IS NOT NULL GROUP BY 1, 2, 3, 4
), invoices AS (
  SELECT * EXCLUDE (cutoff) FROM invoices_at
), daily_at AS (
  SELECT cutoff, country, customer_id, bill_date, sum(amount) AS amount, sum(units) AS units
  FROM invoices_at WHERE amount > 0 GROUP BY 1, 2, 3, 4
), daily AS (
  SELECT *, max(bill_date) OVER (PARTITION BY cutoff) AS last_day,
         date_trunc('week', bill_date)::DATE AS week, date_trunc('month', bill_date)::DATE AS month
  FROM daily_at
), weeks AS (
  SELECT cutoff, last_day, customer_id, week, sum(amount) AS amount,
         row_number() OVER (PARTITION BY cutoff, customer_id ORDER BY week) AS week_no
  FROM daily GROUP BY 1, 2, 3, 4
), rfm AS (
  SELECT cutoff, customer_id, count(*) - 1 AS frequency, (max(week) - min(week)) / 7 AS recency,
         (date_trunc('week', last_day)::DATE - min(week)) / 7 AS tenure,
         coalesce(avg(amount) FILTER (week_no > 1), 0)::DOUBLE AS monetary_value
  FROM weeks GROUP BY cutoff, last_day, customer_id
), gaps AS (
  SELECT *, (bill_date - previous_date)::INT AS gap_days, round(gap_days / 7, 3) AS gap_weeks
  FROM (SELECT *, lag(bill_date) OVER (PARTITION BY cutoff, customer_id ORDER BY bill_date, country)
                  AS previous_date FROM daily)
), rhythm AS (
  SELECT cutoff, customer_id, max(bill_date) AS last_purchase_date,
         (last_day - last_purchase_date) / 7 AS weeks_since_last,
         round_even(sum(round(gap_weeks * 1000)) / (count(gap_weeks) * 10), 0) / 100
           AS cadence_weeks,
         weeks_since_last / nullif(cadence_weeks, 0) AS overdue_ratio
  FROM gaps GROUP BY cutoff, last_day, customer_id
), lifetime AS (
  SELECT cutoff, customer_id, count(DISTINCT month) AS months_bought, sum(amount) AS total_amount,
         sum(units) AS total_units, total_amount::DOUBLE / months_bought AS avg_monthly_sale
  FROM daily GROUP BY 1, 2
), last_year AS (
  SELECT *, date_diff('month', month, last_day) + 1 AS month_no FROM daily WHERE month_no <= 12
), breakup AS (
  SELECT cutoff, customer_id, {months}, sum(amount) AS sales_12m FROM last_year GROUP BY 1, 2
)""".format(
    months=", ".join(
        f"sum(amount) FILTER (month_no = {n}) AS sales_month_{n}"
        for n in range(12, 0, -1)
    )
)


def build_purchase_history_cte(*cutoffs: str, where: str = "true") -> str:
    """Build a WITH clause for the purchase history at each cutoff, from lines matching ``where``."""
    return f"""WITH {OWNED_LINES_CTE}, visible AS (
      SELECT * FROM (SELECT *, unnest({list(cutoffs)}::DATE[]) AS cutoff FROM owned)
      WHERE bill_date < cutoff AND {where}
    ), {_DERIVED_TABLES_CTE}"""


PURCHASE_HISTORY_CTE = build_purchase_history_cte("2025-01-01")

TENANT_OWNERSHIP_AUDIT = f"""
WITH {OWNED_LINES_CTE}, totals AS (
  SELECT tenant, coalesce(country, '') AS country, count(*) AS line_count,
         coalesce(sum(amount), 0) AS amount
  FROM invoice_lines GROUP BY 1, 2
)
SELECT tenant, country,
       CASE WHEN route_order IS NOT NULL THEN 'owned'
            WHEN route_tenant IS NOT NULL THEN 'misfiled' ELSE 'unlisted' END AS status,
       route_tenant, line_count, amount
FROM totals LEFT JOIN listed USING (tenant, country) LEFT JOIN routes USING (country)"""

SALES_SOURCE_PROFILE = f"""
WITH {OWNED_LINES_CTE}
SELECT config.tenant, count(country) AS line_count, count(DISTINCT customer_id) AS customers,
       string_agg(DISTINCT country, ',' ORDER BY country) AS countries,
       min(bill_date) AS first_bill_date, max(bill_date) AS last_bill_date,
       count(country) FILTER (customer_id IS NULL OR bill_number IS NULL OR bill_date IS NULL)
         AS incomplete_lines,
       count(country) FILTER (amount IS NULL) AS null_amount_lines,
       line_count - (SELECT count(*) FROM (SELECT DISTINCT * FROM owned) AS once
                     WHERE once.tenant = config.tenant) AS repeated_lines
FROM tenant_config AS config LEFT JOIN owned ON owned.tenant = config.tenant
GROUP BY config.tenant"""

INVOICE_ROLLUP = f"{PURCHASE_HISTORY_CTE} SELECT * FROM invoices"

DAILY_SALES = f"{PURCHASE_HISTORY_CTE} SELECT * EXCLUDE (cutoff) FROM daily_at"

CUSTOMER_SOURCE_IDS = f"""
WITH {OWNED_LINES_CTE}
SELECT country, customer_id,
       string_agg(DISTINCT source_customer_id, ',' ORDER BY source_customer_id)
         AS source_customer_ids,
       count(DISTINCT source_customer_id) AS id_count
FROM owned WHERE customer_id IS NOT NULL GROUP BY 1, 2"""

LATE_LINE_RESTATEMENT = f"""
{PURCHASE_HISTORY_CTE}, marked AS (
  SELECT *, date_trunc('month', bill_date)::DATE AS month_start,
         loaded_at::DATE > month_start + INTERVAL 1 MONTH AS late
  FROM visible
)
SELECT country, month_start, count(*) AS line_count, coalesce(sum(amount), 0) AS amount,
       count(*) FILTER (late) AS late_lines, coalesce(sum(amount) FILTER (late), 0) AS late_amount,
       count(DISTINCT customer_id) FILTER (late) AS late_customers,
       (max(loaded_at::DATE - bill_date) FILTER (late))::INT AS max_delay_days
FROM marked GROUP BY 1, 2"""

OBSERVATION_WINDOW = f"""
{PURCHASE_HISTORY_CTE}
SELECT min(bill_date) AS observation_start, max(bill_date) AS observation_end,
       last_day(observation_end) AS month_end, (month_end - observation_end)::INT AS days_short
FROM daily_at"""

RFM_SUMMARY = f"{PURCHASE_HISTORY_CTE} SELECT * EXCLUDE (cutoff) FROM rfm"

LAST_SEEN = f"{PURCHASE_HISTORY_CTE} SELECT customer_id, last_purchase_date, weeks_since_last FROM rhythm"

PURCHASE_GAPS = f"""
{PURCHASE_HISTORY_CTE} SELECT country, customer_id, bill_date, previous_date, gap_days, gap_weeks FROM gaps"""

PURCHASE_CADENCE = (
    f"{PURCHASE_HISTORY_CTE} SELECT customer_id, cadence_weeks FROM rhythm"
)

CUSTOMER_OVERDUE_RATIO = f"""
{PURCHASE_HISTORY_CTE} SELECT * EXCLUDE (cutoff) FROM rhythm WHERE weeks_since_last <= 52"""

MONTHLY_SALES = f"""
{PURCHASE_HISTORY_CTE}
SELECT customer_id, month AS month_start, last_day(month) AS month_end,
       sum(amount) AS amount, sum(units) AS units
FROM daily GROUP BY 1, 2"""

AVG_MONTHLY_SALES = f"{PURCHASE_HISTORY_CTE} SELECT * EXCLUDE (cutoff) FROM lifetime"

TRAILING_TOTAL = f"{PURCHASE_HISTORY_CTE} SELECT customer_id, sales_12m FROM breakup"

MONTHLY_BREAKUP = f"{PURCHASE_HISTORY_CTE} SELECT * EXCLUDE (cutoff) FROM breakup"

_MONTHS_CTE = """
months AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
  FROM daily
)"""

COHORT_RETENTION = f"""
{PURCHASE_HISTORY_CTE}, {_MONTHS_CTE},
members AS (SELECT customer_id, min(month) AS cohort_month FROM daily GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       count(DISTINCT members.customer_id) AS cohort_size,
       count(DISTINCT daily.customer_id) AS buyers, buyers / cohort_size AS retention,
       coalesce(sum(amount), 0) AS amount
FROM members JOIN months ON month_start >= cohort_month
LEFT JOIN daily ON daily.customer_id = members.customer_id AND month = month_start
GROUP BY 1, 2"""

CUSTOMER_BASE_MOVEMENT = f"""
{PURCHASE_HISTORY_CTE}, {_MONTHS_CTE}, states AS (
  SELECT last_day(month_start) AS month_end, min(month) = month_start AS is_new,
         bool_or(last_day(month_start) - bill_date BETWEEN 0 AND 364) AS is_active,
         bool_or(month_start - 1 - bill_date BETWEEN 0 AND 364) AS was_active
  FROM months JOIN daily ON month <= month_start GROUP BY month_start, customer_id
)
SELECT month_end, count(*) FILTER (is_active) AS active_customers,
       count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (is_active AND NOT is_new AND NOT was_active) AS reactivated_customers,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_customers
FROM states GROUP BY 1"""

# The exact values that ``approx_active_customers`` estimates.
EXACT_TRAILING_BUYERS = f"""
{PURCHASE_HISTORY_CTE}, {_MONTHS_CTE}
SELECT coalesce(country, 'ALL COUNTRIES') AS country, month_start, count(*) AS invoices,
       count(DISTINCT customer_id) AS customers
FROM months JOIN invoices
  ON bill_date >= month_start - INTERVAL 11 MONTH AND bill_date <= last_day(month_start)
WHERE amount > 0 GROUP BY GROUPING SETS ((invoices.country, month_start), (month_start))"""

DAILY_SALES_INCREMENTAL_MERGE = f"""
SELECT country, customer_id, bill_date,
       CASE WHEN earlier.amount IS NULL THEN 'inserted' WHEN merged.amount IS NULL THEN 'deleted'
            WHEN earlier.amount = merged.amount AND earlier.units = merged.units THEN 'unchanged'
            ELSE 'updated' END AS change_type,
       earlier.amount AS old_amount, earlier.units AS old_units, merged.amount, merged.units
FROM ({build_purchase_history_cte("2025-01-01", where="loaded_at < DATE '2024-12-01'")}
      SELECT * FROM daily_at) AS earlier
FULL JOIN ({DAILY_SALES}) AS merged USING (country, customer_id, bill_date)"""

RFM_SUMMARY_INCREMENTAL_MERGE = f"""
SELECT customer_id, earlier.frequency AS old_frequency, earlier.recency AS old_recency,
       earlier.tenure AS old_tenure, earlier.monetary_value AS old_monetary_value,
       merged.frequency, merged.recency, merged.tenure, merged.monetary_value
FROM ({build_purchase_history_cte("2025-01-01", where="loaded_at < DATE '2024-12-01'")}
      SELECT * FROM rfm) AS earlier
FULL JOIN ({RFM_SUMMARY}) AS merged USING (customer_id)"""
