"""Compare the delivered churn report and its underlying invoices between two period closes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numeric import sum_money
from ebbwatch.operators.invoices import INVOICE_KEY, invoice_rollup
from ebbwatch.runtime import broadcast_if_small, materialize_table

MOVEMENTS = ENTERED, LEFT, STAYED = "entered", "left", "stayed"

_REPORT_KEY = ["country", "customer_id"]
_COMPARED_COLUMNS = ("sales_12m", "churn_probability", "expected_purchases")
_DISPLAY_COLUMNS = ("frequency", "last_purchase_date", *_COMPARED_COLUMNS)


def report_movement(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return one row per country and customer in either delivered report, with its ``movement``.

    Metrics are null for a report that lacks the row. ``tenant`` is the row's latest recipient.
    """
    rename_map = {name: f"previous_{name}" for name in ("tenant", *_COMPARED_COLUMNS)}
    previous_metrics = previous_df.select(*_REPORT_KEY, *rename_map).withColumnsRenamed(
        rename_map
    )
    movement = (
        F.when(F.col("previous_tenant").isNull(), ENTERED)
        .when(F.col("tenant").isNull(), LEFT)
        .otherwise(STAYED)
    )
    return current_df.join(previous_metrics, _REPORT_KEY, "full").select(
        F.coalesce("tenant", "previous_tenant").alias("tenant"),
        *_REPORT_KEY,
        movement.alias("movement"),
        *_DISPLAY_COLUMNS,
        *(rename_map[name] for name in _COMPARED_COLUMNS),
    )


def risk_bridge(movement_df: DataFrame) -> DataFrame:
    """Decompose the change in sales at risk since the previous report, per tenant and country.

    Sales at risk are ``sales_12m`` times churn probability. ``previous_at_risk`` plus the four
    ``from_`` columns equals ``at_risk``. Those columns cover customer entries, customer exits,
    sales changes at the previous probability, and probability changes on current sales.
    """

    def get_sales_or_zero(name: str) -> Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))

    def sum_for_movements(value: Column, *movements: str) -> Column:
        return F.sum(F.when(F.col("movement").isin(*movements), value).otherwise(0.0))

    old_sales = get_sales_or_zero("previous_sales_12m")
    new_sales = get_sales_or_zero("sales_12m")
    old_risk = F.col("previous_churn_probability")
    new_risk = F.col("churn_probability")
    return movement_df.groupBy("tenant", "country").agg(
        *(
            F.count_if(F.col("movement") == kind).alias(f"{kind}_rows")
            for kind in MOVEMENTS
        ),
        sum_money("previous_sales_12m").alias("previous_sales_12m"),
        sum_money("sales_12m").alias("sales_12m"),
        sum_for_movements(old_sales * old_risk, LEFT, STAYED).alias("previous_at_risk"),
        sum_for_movements(new_sales * new_risk, ENTERED).alias("from_entries"),
        sum_for_movements(-old_sales * old_risk, LEFT).alias("from_exits"),
        sum_for_movements((new_sales - old_sales) * old_risk, STAYED).alias(
            "from_sales"
        ),
        sum_for_movements(new_sales * (new_risk - old_risk), STAYED).alias(
            "from_probability"
        ),
        sum_for_movements(new_sales * new_risk, ENTERED, STAYED).alias("at_risk"),
    )


def invoice_changes(existing_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the before and after state of each invoice in ``new_lines``, with the ``effect``.

    An invoice with no existing lines is ``new``. One whose net amount was positive and no longer is
    becomes ``cancelled``, and the reverse is ``revived``. Otherwise it is ``redated`` if its date
    changed, ``changed`` if only its amount did, or ``unchanged``. If few invoices are affected,
    their keys are broadcast so that only their existing lines are shuffled.
    """
    keys = list(INVOICE_KEY)
    increments = materialize_table(invoice_rollup(new_lines))
    affected_lines = existing_lines.join(
        broadcast_if_small(increments.select(keys)), keys, "left_semi"
    )
    rename_map = {"bill_date": "previous_bill_date", "amount": "previous_amount"}
    previous_df = (
        invoice_rollup(affected_lines)
        .select(*keys, *rename_map)
        .withColumnsRenamed(rename_map)
    )

    old_date, old_amount = map(F.col, rename_map.values())
    new_date = F.greatest("bill_date", old_date)
    new_amount = (F.col("amount") + F.coalesce(old_amount, F.lit(0))).cast(
        "decimal(38,2)"
    )
    effect = (
        F.when(old_date.isNull(), "new")
        .when((old_amount > 0) & (new_amount <= 0), "cancelled")
        .when((old_amount <= 0) & (new_amount > 0), "revived")
        .when(new_date != old_date, "redated")
        .when(new_amount != old_amount, "changed")
        .otherwise("unchanged")
    )
    return increments.join(previous_df, keys, "left").select(
        *keys,
        effect.alias("effect"),
        F.col("line_count").alias("added_lines"),
        old_date,
        new_date.alias("bill_date"),
        old_amount,
        new_amount.alias("amount"),
    )
