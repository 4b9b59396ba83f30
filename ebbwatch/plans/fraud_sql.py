"""DuckDB SQL for the fraud queries that do not require a model or a random split."""

from ebbwatch.plans.drift_sql import build_unpivot_sql
from ebbwatch.schemas import CARD_FEATURES

DATASET_SHAPE = (
    "SELECT count(*) AS num_samples, 12 AS num_features FROM card_transactions"
)

FRAUD_BASELINE_REPORT = """
WITH judged AS (
  SELECT label, if(isfinite(amount) AND amount > 200, 1, 0) AS prediction
  FROM card_transactions WHERE label IN (0, 1)
), classes AS (
  SELECT class::VARCHAR AS report_row, count(*) FILTER (label = class) AS support,
         count(*) FILTER (prediction = class) AS predicted,
         count(*) FILTER (label = prediction) AS correct,
         correct / greatest(predicted, 1) AS precision_score,
         correct / greatest(support, 1) AS recall_score,
         2 * correct / greatest(predicted + support, 1) AS f1_score
  FROM (VALUES (0), (1)) AS known(class) LEFT JOIN judged ON class IN (label, prediction)
  GROUP BY class
)
SELECT *, (SELECT sum(correct) / greatest(sum(support), 1) FROM classes) AS accuracy FROM (
  SELECT * FROM classes
  UNION ALL
  SELECT name, sum(support)::BIGINT, sum(predicted)::BIGINT, sum(correct)::BIGINT,
         sum(weight * COLUMNS('_score$')) / greatest(sum(weight), 1)
  FROM (SELECT *, unnest(['macro avg', 'weighted avg']) AS name, unnest([1, support]) AS weight
        FROM classes)
  GROUP BY name)"""

# Compute ROC AUC from the Mann-Whitney U statistic of the fraud rows, averaging tied ranks.
FRAUD_FEATURE_AUC = f"""
WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
  FROM ({build_unpivot_sql("card_transactions", "labelled", CARD_FEATURES, "label")}) WHERE grp IN (0, 1)
)
SELECT feature, count(value) FILTER (grp = 1) AS frauds,
       count(value) FILTER (grp = 0) AS non_frauds, count(grp) - count(value) AS missing,
       (sum(mean_rank) FILTER (grp = 1 AND value IS NOT NULL) - frauds * (frauds + 1) / 2)
         / nullif(frauds * non_frauds, 0) AS roc_auc
FROM (SELECT unnest({list(CARD_FEATURES)}) AS feature) LEFT JOIN ranked USING (feature)
GROUP BY 1"""
