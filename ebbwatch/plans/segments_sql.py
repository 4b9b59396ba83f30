"""DuckDB SQL equivalents of the segment queries."""

from ebbwatch.plans.drift_sql import (
    ENGAGEMENT_DRIFT_MEASURES,
    build_engagement_ratios_sql,
)

SEGMENT_NAME_EXPR = """CASE coalesce(label, 9999) WHEN 0 THEN 'DIGITAL' WHEN 1 THEN 'NON_DIGITAL'
  WHEN 2 THEN 'PRO_KNOWLEDGE' WHEN 3 THEN 'SELECTIVELY_ENGAGED' WHEN 9999 THEN 'NOT_ENGAGED'
  ELSE 'UNKNOWN' END"""

_SEGMENT_NAMES = [
    "DIGITAL",
    "NON_DIGITAL",
    "SELECTIVELY_ENGAGED",
    "PRO_KNOWLEDGE",
    "NOT_ENGAGED",
]

INDICATOR_RULES = {
    "learning_none": "learning_engagement = 0",
    "learning_some": "learning_engagement > 0",
    "email_full": "email_engagement = 1",
    "email_above_average": "email_engagement > 0.5 AND email_engagement <= 0.75",
    "email_high": "email_engagement > 0.75 AND email_engagement < 1",
    "email_low": "email_engagement > 0 AND email_engagement <= 0.25",
    "email_medium": "email_engagement > 0.25 AND email_engagement <= 0.5",
    "email_no": "email_engagement = 0",
    "meeting_some": "meeting_engagement > 0 AND meeting_engagement <= 1",
    "event_some": "event_engagement > 0 AND event_engagement <= 1",
}
_SCALED_INDICATOR_EXPRS = ", ".join(
    f"(if({rule}, 1, 0) - min(if({rule}, 1, 0)) OVER (PARTITION BY grp))::DOUBLE AS {name}"
    for name, rule in INDICATOR_RULES.items()
)

_PERCENTAGE_EXPRS = ", ".join(
    f"round_even(10000 * count(*) FILTER ({rule}) / nullif(segment_size, 0), 0) / 100 AS {name}_pct"
    for name, rule in {
        "partial": "email_engagement <> 0 AND email_engagement <> 1",
        "full": "email_engagement = 1",
        "learning": "learning_engagement <> 0",
        "remote": "remote_calls > 0",
        "f2f": "face_to_face_app > 0",
    }.items()
)


def build_segment_evaluation_cte(
    group_expr: str, table: str = "engagement_current"
) -> str:
    """Build a WITH clause of profiles, statuses and silhouettes per non-null ``group_expr``."""
    groups_sql = (
        "SELECT 0 AS grp" if group_expr == "0" else "SELECT DISTINCT grp FROM contacts"
    )
    return f"""
WITH contacts AS (
  SELECT *, {group_expr} AS grp, {SEGMENT_NAME_EXPR} AS segment FROM {build_engagement_ratios_sql(table)} WHERE grp IS NOT NULL
), profile AS (
  SELECT grp, segment, count(contact_id) AS segment_size, min(email_sent) AS min_email_sent,
         {_PERCENTAGE_EXPRS}
  FROM (SELECT * FROM contacts UNION ALL BY NAME
        SELECT grp, unnest({_SEGMENT_NAMES}) AS segment FROM ({groups_sql}))
  GROUP BY 1, 2
), statuses AS (
  SELECT *,
    CASE WHEN segment_size = 0 THEN 'not formed' WHEN segment = 'UNKNOWN' THEN 'unknown'
         WHEN CASE segment
           WHEN 'DIGITAL' THEN full_pct < 90 OR learning_pct > 10
           WHEN 'PRO_KNOWLEDGE' THEN learning_pct < 90
           WHEN 'SELECTIVELY_ENGAGED'
             THEN min_email_sent < 2 OR partial_pct < 90 OR learning_pct > 10
           ELSE partial_pct > 10 OR learning_pct > 10 END THEN 'misclassified'
         ELSE 'aligned with train results' END AS status,
    replace('ClusterSize=' || segment_size || CASE segment
      WHEN 'DIGITAL' THEN format(',EMAIL_ENG={{}}%,LEARNING_ENG={{}}%', full_pct, learning_pct)
      WHEN 'NON_DIGITAL' THEN format(
        ',REMOTE_CALLS={{}}%,F2F_APP={{}}%,EMAIL_ENG={{}}%,LEARNING_ENG={{}}%',
        remote_pct, f2f_pct, partial_pct, learning_pct)
      WHEN 'SELECTIVELY_ENGAGED' THEN format(
        ',MIN_EMAIL_SENT={{}},EMAIL_ENG between 0 to 1={{}}%,LEARNING_ENG={{}}%',
        coalesce(min_email_sent::VARCHAR, 'nan'), partial_pct, learning_pct)
      WHEN 'PRO_KNOWLEDGE' THEN format(',LEARNING_ENG={{}}%', learning_pct)
      WHEN 'NOT_ENGAGED' THEN format(
        ',LEARNING_ENG={{}}%,EMAIL_ENG={{}}%,REMOTE_CALLS={{}}%,F2F_APP={{}}%',
        learning_pct, partial_pct, remote_pct, f2f_pct) END, ',', ',' || chr(10)) AS description
  FROM profile
), health AS (
  SELECT * EXCLUDE (remote_pct, f2f_pct, description),
         if(bool_or(status = 'misclassified') OVER (PARTITION BY grp), 'Dropped', 'Stable')
           AS model_performance
  FROM statuses
), matrix AS (
  SELECT *, [{", ".join(INDICATOR_RULES)}] AS vector
  FROM (SELECT grp, contact_id, segment,
               (dense_rank() OVER (PARTITION BY grp ORDER BY segment) - 1)::INT AS segment_code,
               {_SCALED_INDICATOR_EXPRS}
        FROM contacts WHERE segment <> 'NOT_ENGAGED')
), vectors AS (
  SELECT grp, segment, vector, count(*) AS n FROM matrix GROUP BY 1, 2, 3
), mean_distances AS (
  SELECT grp, here.segment, here.vector, there.segment AS other,
         sum(there.n * list_distance(here.vector, there.vector))
           / nullif(sum(there.n) - (here.segment = there.segment)::INT, 0) AS distance
  FROM vectors AS here JOIN vectors AS there USING (grp) GROUP BY 1, 2, 3, 4
), vector_scores AS (
  SELECT grp, segment, vector,
         min(other) FILTER (other <> segment AND distance <= nearest + 1e-9) AS nearest_segment,
         min(distance) FILTER (other = segment) AS own_distance, min(nearest) AS nearest_distance,
         nearest_distance * 0 + coalesce((nearest_distance - own_distance)
           / nullif(greatest(nearest_distance, own_distance), 0), 0) AS silhouette
  FROM (SELECT *, min(if(other = segment, NULL, distance))
                    OVER (PARTITION BY grp, segment, vector) AS nearest FROM mean_distances)
  GROUP BY 1, 2, 3
), scores AS (
  SELECT * FROM matrix JOIN vector_scores USING (grp, segment, vector)
)"""


_CURRENT_EVALUATION_CTE = build_segment_evaluation_cte("0")
_BATCH_EVALUATION_CTE = build_segment_evaluation_cte(
    "{'day': execution_date, 'version': model_version}", "engagement_history"
)
_MEAN_SILHOUETTE_EXPR = "round_even(avg(silhouette) * 1000, 0) / 1000"

ENGAGEMENT_SOURCE_PROFILE = """
SELECT side, tenant, count(*) AS row_count, count(DISTINCT contact_id) AS contacts,
       string_agg(DISTINCT country, ',' ORDER BY country) AS countries,
       count(*) FILTER (email_sent + meeting_invited + webinar_invited + module_started
                        + remote_calls + face_to_face_app IS NULL) AS incomplete_rows,
       min(execution_date) AS first_execution_date, max(execution_date) AS last_execution_date,
       first(model_version ORDER BY execution_date, model_version) AS model_version
FROM (SELECT *, 'baseline' AS side FROM engagement_baseline UNION ALL BY NAME
      SELECT *, 'current' AS side FROM engagement_current)
GROUP BY 1, 2"""

BATCH_METADATA = """
SELECT min(execution_date) AS batch_date,
       first(model_version ORDER BY execution_date, model_version) AS model_version,
       (batch_date - 180)::VARCHAR || ' to ' || batch_date AS report_period
FROM engagement_current"""

_BINARY_BUCKET_EXPRS = ", ".join(
    f"""CASE WHEN {name}_engagement = 0 THEN '0.0'
             WHEN {name}_engagement BETWEEN 0 AND 1 THEN '>0.0 - 1.0' END AS {name}_bucket"""
    for name in ("meeting", "event", "learning")
)

ENGAGEMENT_FEATURES = f"""
SELECT contact_id, tenant, {SEGMENT_NAME_EXPR} AS segment, COLUMNS('_engagement$'),
       CASE WHEN email_engagement = 1 THEN '100_prcnt' WHEN email_engagement >= 0 THEN
         ['No', 'Low', 'Medium', 'AboveAverage', 'High'][ceil(email_engagement * 4)::BIGINT + 1]
       END AS email_bucket,
       {_BINARY_BUCKET_EXPRS}
FROM {build_engagement_ratios_sql("engagement_current")}"""

ENGAGEMENT_ONE_HOT = f"""
WITH engaged AS (
  SELECT contact_id, segment,
         ['email_bucket=' || email_bucket, 'learning_bucket=' || learning_bucket,
          'event_bucket=' || event_bucket, 'meeting_bucket=' || meeting_bucket] AS held
  FROM ({ENGAGEMENT_FEATURES}) WHERE segment <> 'NOT_ENGAGED'
), seen AS (
  SELECT DISTINCT unnest(held) AS name, generate_subscripts(held, 1) AS place FROM engaged
)
SELECT contact_id, segment,
       coalesce(array_to_string([list_contains(held, n)::INT FOR n IN names], ''), '')
         AS indicators,
       coalesce(array_to_string(held, ','), '') AS categories
FROM engaged, (SELECT list(name ORDER BY place, name) AS names FROM seen WHERE name IS NOT NULL)"""

SEGMENT_COUNTS = f"""
SELECT {SEGMENT_NAME_EXPR} AS segment, count(*) AS segment_size FROM engagement_current GROUP BY 1"""

SEGMENT_PROFILE = f"{_CURRENT_EVALUATION_CTE} SELECT * EXCLUDE (grp) FROM profile"

SEGMENT_STATUS = (
    f"{_CURRENT_EVALUATION_CTE} SELECT segment, status, description FROM statuses"
)

SEGMENT_HEALTH_BY_COUNTRY = f"""
{build_segment_evaluation_cte("country")} SELECT grp AS country, * EXCLUDE (grp) FROM health"""

MISSING_SEGMENTS_BY_COUNTRY = f"""
SELECT country, segment FROM ({SEGMENT_HEALTH_BY_COUNTRY}) WHERE segment_size = 0"""

MODEL_HEALTH_BY_BATCH = f"""
{_BATCH_EVALUATION_CTE}
SELECT grp.day AS execution_date, grp.version AS model_version,
       count(*) FILTER (status = 'misclassified') AS misclassified_segments, model_performance
FROM health GROUP BY 1, 2, 4"""

SEGMENT_INDICATOR_MATRIX = (
    f"{_CURRENT_EVALUATION_CTE} SELECT * EXCLUDE (grp, vector) FROM matrix"
)

INDICATOR_COVERAGE = f"""
{_CURRENT_EVALUATION_CTE}
SELECT unnest({list(INDICATOR_RULES)}) AS indicator,
       unnest([{", ".join(f"count(*) FILTER ({rule})" for rule in INDICATOR_RULES.values())}])
         AS contacts
FROM contacts WHERE segment <> 'NOT_ENGAGED'"""

SEGMENT_SILHOUETTE = f"""
{_CURRENT_EVALUATION_CTE}
SELECT coalesce(segment, 'ALL') AS segment, count(*) AS row_count, {_MEAN_SILHOUETTE_EXPR} AS silhouette
FROM scores GROUP BY ROLLUP (scores.segment)"""

SEGMENT_MISFIT_CONTACTS = f"""
{_CURRENT_EVALUATION_CTE}
SELECT contact_id, segment, nearest_segment, own_distance, nearest_distance, silhouette
FROM scores WHERE silhouette < -1e-9"""

SILHOUETTE_BY_BATCH = f"""
{_BATCH_EVALUATION_CTE}
SELECT grp.day AS execution_date, grp.version AS model_version, row_count,
       count(segment) AS engaged_rows, count(DISTINCT segment)::INT AS segments,
       {_MEAN_SILHOUETTE_EXPR} AS silhouette
FROM (SELECT grp, count(*) AS row_count FROM contacts GROUP BY 1) LEFT JOIN scores USING (grp)
GROUP BY 1, 2, 3"""

SEGMENT_MIGRATION = f"""
WITH appearances AS (
  SELECT contact_id, execution_date, min({SEGMENT_NAME_EXPR}) AS to_segment
  FROM (SELECT * FROM engagement_history UNION ALL SELECT * FROM engagement_current) GROUP BY 1, 2
), moves AS (
  SELECT *, lag(to_segment, 1, 'NEW') OVER (PARTITION BY contact_id ORDER BY execution_date)
              AS from_segment
  FROM appearances
)
SELECT execution_date, from_segment, to_segment, count(*) AS contacts,
       count(*) / sum(count(*)) OVER (PARTITION BY execution_date, from_segment) AS share
FROM moves GROUP BY 1, 2, 3"""

_DESCRIPTION_EXPRS = ", ".join(
    f"(SELECT description FROM statuses WHERE segment = '{name}') AS cluster_{name.lower()}"
    for name in _SEGMENT_NAMES
)
_KL_DIVERGENCE_EXPRS = ", ".join(
    f"(SELECT kl FROM measures WHERE feature = '{name}') AS kl_{name}"
    for name in (
        "remote_calls",
        "face_to_face_app",
        "email_sent",
        "webinar_invited",
        "module_started",
        "meeting_invited",
        "email_engagement",
        "learning_engagement",
        "event_engagement",
        "meeting_engagement",
    )
)

MONITORING_REPORT = f"""
{_CURRENT_EVALUATION_CTE}, measures AS ({ENGAGEMENT_DRIFT_MEASURES})
SELECT report_period, (SELECT {_MEAN_SILHOUETTE_EXPR} FROM scores) AS silhouette, {_DESCRIPTION_EXPRS},
       'KL(P||Q)' AS drift_test, {_KL_DIVERGENCE_EXPRS}, model_version,
       TIMESTAMP '2025-01-15 06:00:00' AS execution_date,
       (SELECT min(model_performance) FROM health) AS model_performance
FROM ({BATCH_METADATA})"""
