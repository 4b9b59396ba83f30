"""DuckDB SQL for the drift queries. Exact small-sample p-values have no SQL equivalent."""

from collections.abc import Sequence

from ebbwatch.operators.contacts import MONITORED_FEATURES
from ebbwatch.schemas import CARD_FEATURES


def build_engagement_ratios_sql(table: str) -> str:
    """Build a subquery that adds the four engagement ratios to a table of scored contacts."""
    return f"""(
      SELECT *, if(email_sent = 0, 0, email_opened / email_sent) AS email_engagement,
             if(meeting_invited = 0, 0, meeting_attended / meeting_invited) AS meeting_engagement,
             if(webinar_invited = 0, 0, webinar_attended / webinar_invited) AS event_engagement,
             if(module_started > 20, 1, module_started / 20) AS learning_engagement
      FROM {table})"""


def build_unpivot_sql(
    source: str, side: str, features: Sequence[str], group_expr: str = "0"
) -> str:
    """Build a SELECT that unpivots to (grp, side, feature, value); non-finite values become null."""
    value_exprs = ", ".join(
        f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL)" for name in features
    )
    return f"""SELECT {group_expr} AS grp, '{side}' AS side, unnest({list(features)}) AS feature,
                      unnest([{value_exprs}]) AS value FROM {source} WHERE grp IS NOT NULL"""


def build_drift_cte(
    baseline_sql: str, current_sql: str, bins_from: str = "true"
) -> str:
    """Build a WITH clause comparing two long-format queries: histograms, KL divergence and KS test.

    Bin edges come from rows matching ``bins_from``; out-of-range values go in the first or last bin.
    """
    return f"""
WITH observed AS ({baseline_sql} UNION ALL {current_sql}), counts AS (
  SELECT grp, feature, value, count(value) FILTER (side = 'baseline') AS p_count,
         count(value) FILTER (side = 'current') AS q_count
  FROM observed GROUP BY 1, 2, 3
), ranges AS (
  SELECT grp, feature, min(value) AS smallest, max(value) AS largest,
         smallest - if(smallest = largest, 0.5, 0) AS low,
         largest + if(smallest = largest, 0.5, 0) AS high,
         if(smallest = largest, 1, ceil(log2(count(value)) + 1))::INT AS k
  FROM observed WHERE value IS NOT NULL AND {bins_from} GROUP BY 1, 2
), edges AS (
  SELECT *, low + bin * ((high - low) / k) AS lower_edge,
         if(bin = k - 1, high, low + (bin + 1) * ((high - low) / k)) AS upper_edge
  FROM (SELECT *, unnest(range(k))::INT AS bin FROM ranges)
), binned AS (
  SELECT grp, feature, bin, lower_edge, upper_edge,
         sum(if(inside, p_count, 0))::BIGINT AS baseline_count,
         sum(if(inside, q_count, 0))::BIGINT AS current_count
  FROM (SELECT *, (bin = 0 OR value >= lower_edge) AND (bin = k - 1 OR value < upper_edge) AS inside
        FROM edges JOIN counts USING (grp, feature))
  GROUP BY 1, 2, 3, 4, 5
), plain AS (
  SELECT *, nullif(baseline_count, 0) / sum(baseline_count) OVER bins AS p,
         nullif(current_count, 0) / sum(current_count) OVER bins AS q
  FROM binned WINDOW bins AS (PARTITION BY grp, feature)
), histogram AS (
  SELECT * EXCLUDE (p, q),
         coalesce(p, if(min(p) OVER bins <= 1e-4, min(p) OVER bins / 1e6, 1e-4)) AS baseline_share,
         coalesce(q, if(min(q) OVER bins <= 1e-4, min(q) OVER bins / 1e6, 1e-4)) AS current_share
  FROM plain WINDOW bins AS (PARTITION BY grp, feature)
  QUALIFY count(p) OVER bins > 0 AND count(q) OVER bins > 0
), divergences AS (
  SELECT grp, feature, round_even(sum(p * ln(p / q)) * 1e4, 0) / 1e4 AS kl
  FROM (SELECT grp, feature, baseline_share / sum(baseline_share) OVER bins AS p,
               current_share / sum(current_share) OVER bins AS q
        FROM histogram WINDOW bins AS (PARTITION BY grp, feature))
  GROUP BY 1, 2
), distances AS (
  SELECT grp, feature, sum(p_count)::BIGINT AS n_baseline, sum(q_count)::BIGINT AS n_current,
         max(gap) AS ks_statistic,
         ks_statistic * sqrt(n_baseline * n_current / (n_baseline + n_current)) AS scaled
  FROM (SELECT *, abs(sum(p_count) OVER below / nullif(sum(p_count) OVER whole, 0)
                      - sum(q_count) OVER below / nullif(sum(q_count) OVER whole, 0)) AS gap
        FROM counts WINDOW whole AS (PARTITION BY grp, feature),
                           below AS (PARTITION BY grp, feature ORDER BY value))
  GROUP BY 1, 2
), large_sample_report AS (
  SELECT grp, feature, n_baseline, n_current, kl, ks_statistic,
         round_even(1e4 * if(scaled < 0.2, 1, 2 * list_sum(
           [pow(-1, j - 1) * exp(-2 * pow(j * scaled, 2)) FOR j IN range(1, 101)])), 0) / 1e4
           AS p_value,
         CASE p_value < 0.05 WHEN true THEN 'DETECTED' WHEN false THEN 'NOT_DETECTED' END AS drift
  FROM distances LEFT JOIN divergences USING (grp, feature)
)"""


def _build_engagement_drift_cte(
    baseline_source: str, scored_source: str, group_expr: str = "0"
) -> str:
    return build_drift_cte(
        build_unpivot_sql(baseline_source, "baseline", MONITORED_FEATURES, group_expr),
        build_unpivot_sql(
            build_engagement_ratios_sql(scored_source),
            "current",
            MONITORED_FEATURES,
            group_expr,
        ),
    )


_POOLED_DRIFT_CTE = _build_engagement_drift_cte(
    "engagement_baseline", "engagement_current"
)
_MEASURES_SELECT = "SELECT * EXCLUDE (grp, p_value, drift) FROM large_sample_report"
DEDUPLICATED_CARD_FEED = "(SELECT DISTINCT ON (txn_id) * FROM card_feed)"

DRIFT_HISTOGRAMS = f"{_POOLED_DRIFT_CTE} SELECT * EXCLUDE (grp) FROM histogram"

# Sample sizes, KL divergence and KS statistic for the pooled reports.
ENGAGEMENT_DRIFT_MEASURES = f"{_POOLED_DRIFT_CTE} {_MEASURES_SELECT}"
CARD_DRIFT_MEASURES = (
    build_drift_cte(
        build_unpivot_sql("card_transactions", "baseline", CARD_FEATURES),
        build_unpivot_sql(DEDUPLICATED_CARD_FEED, "current", CARD_FEATURES),
    )
    + _MEASURES_SELECT
)

DENSITY_CURVES = f"""
{_POOLED_DRIFT_CTE}, curves AS (
  SELECT feature, side, min(value) AS low, max(value) - low AS extent, count(value) AS n,
         stddev_samp(value) * pow(n, -0.2) AS bandwidth
  FROM observed GROUP BY 1, 2 HAVING extent > 0
), grid AS (
  SELECT *, low - extent / 2 + point_no * 2 * extent / 999 AS x
  FROM (SELECT *, unnest(range(1000))::INT AS point_no FROM curves)
), heights AS (
  SELECT feature, side, point_no, x, bandwidth,
         sum(if(side = 'baseline', p_count, q_count) * exp(-pow((x - value) / bandwidth, 2) / 2)
             / (n * bandwidth * sqrt(2 * pi()))) AS height
  FROM grid JOIN counts USING (feature) GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE (height), if(height < 1e-12, 0, height) AS density FROM heights"""

DRIFT_BY_COUNTRY = f"""
{_build_engagement_drift_cte("engagement_baseline", "engagement_current", "country")}
SELECT grp AS country, * EXCLUDE (grp) FROM large_sample_report"""

_BASELINE_PER_BATCH = """(
  SELECT *, unnest((SELECT list(DISTINCT execution_date) FROM engagement_history)) AS execution_date
  FROM engagement_baseline)"""

DRIFT_BY_BATCH = f"""
{_build_engagement_drift_cte(_BASELINE_PER_BATCH, "engagement_history", "execution_date")}
SELECT grp AS execution_date, * EXCLUDE (grp) FROM large_sample_report"""

_TRAINING_PER_DAY = """(
  SELECT *, unnest((SELECT list(DISTINCT occurred_at::DATE) FROM card_feed)) AS payment_date
  FROM card_transactions)"""

# WITH clause comparing each day's payments with the training data, using the training data's bins.
DAILY_CARD_DRIFT_CTE = build_drift_cte(
    build_unpivot_sql(_TRAINING_PER_DAY, "baseline", CARD_FEATURES, "payment_date"),
    build_unpivot_sql(
        DEDUPLICATED_CARD_FEED, "current", CARD_FEATURES, "occurred_at::DATE"
    ),
    bins_from="side = 'baseline'",
)

# The exact values that ``approx_card_ks`` estimates.
EXACT_DAILY_CARD_KS = f"""
{DAILY_CARD_DRIFT_CTE}
SELECT grp AS payment_date, feature, n_baseline, n_current, ks_statistic FROM distances"""
