"""Input profiling before a run, and counts of the rows dropped by each filter."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.labels import to_sorted_csv
from ebbwatch.functions.numeric import total
from ebbwatch.operators.tenants import Tenants, filter_by_tenant_ownership
from ebbwatch.runtime import create_small_dataframe


def preview(
    df: DataFrame, order_by: Sequence[Column | str], num_rows: int = 5
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``; each task keeps only its local top N."""
    return df.orderBy(*order_by).limit(num_rows)


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    has_null = F.lit(False)
    for name in columns:
        has_null |= F.col(name).isNull()
    return has_null


def source_profile(
    df: DataFrame,
    by: Sequence[str],
    date_col: str,
    entity_col: str,
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Profile each source: countries, date range, distinct entity count and summed ``metrics``."""
    first_col = f"first_{date_col}"
    last_col = f"last_{date_col}"
    # Grouping sets compute the distinct count and country metrics in one scan and one large shuffle.
    grouped_df = df.groupingSets(
        [[*by, "country"], [*by, entity_col]], *by, "country", entity_col
    ).agg(
        (F.grouping(entity_col) == 1).alias("per_country"),
        F.min(date_col).alias(first_col),
        F.max(date_col).alias(last_col),
        *(total(value).alias(name) for name, value in metrics.items()),
    )
    return grouped_df.groupBy(*by).agg(
        F.count(entity_col).alias("entities"),
        to_sorted_csv(F.collect_set("country")).alias("countries"),
        F.min(first_col).alias(first_col),
        F.max(last_col).alias(last_col),
        *(
            F.sum(F.when(F.col("per_country"), F.col(name))).alias(name)
            for name in metrics
        ),
    )


def sales_source_profile(lines: DataFrame, tenants: Tenants) -> DataFrame:
    """Profile counts, countries, dates and data quality of each tenant's lines, even if it has none."""
    distinct_lines = (
        filter_by_tenant_ownership(lines, tenants).groupBy(*lines.columns).count()
    )
    row_count = F.col("count")
    quality_metrics = {
        "incomplete_lines": F.when(
            any_null(["customer_id", "bill_number", "bill_date"]), row_count
        ),
        "null_amount_lines": F.when(F.col("amount").isNull(), row_count),
        "repeated_lines": row_count - 1,
    }
    metrics = {"line_count": row_count, **quality_metrics}
    profile = source_profile(
        distinct_lines, ["tenant"], "bill_date", "customer_id", metrics
    )
    tenants_df = create_small_dataframe(
        lines.sparkSession, [[name] for name in tenants.names], "tenant string"
    )
    return (
        tenants_df.join(profile, "tenant", "left")
        .select(
            "tenant",
            "line_count",
            F.col("entities").alias("customers"),
            "countries",
            "first_bill_date",
            "last_bill_date",
            *quality_metrics,
        )
        .fillna(0)
    )


def dataset_shape(df: DataFrame, not_features: Sequence[str]) -> DataFrame:
    """Return a single row with the sample count and feature count."""
    num_features = len(df.drop(*not_features).columns)
    return df.agg(
        F.count("*").alias("num_samples"), F.lit(num_features).alias("num_features")
    )


def filter_funnel(
    df: DataFrame,
    rules: Mapping[str, Column],
    weight_col: str | None = None,
    first_stage_no: int = 1,
) -> DataFrame:
    """Count the input and output rows of each filter rule, applied in order, in a single pass.

    For pre-aggregated input, ``weight_col`` holds the number of source rows each row represents.
    """
    row_weight = F.col(weight_col) if weight_col else F.lit(1)
    passes_filters, stages = F.lit(True), []
    for stage_no, (stage, rule) in enumerate(rules.items(), first_stage_no):
        rows_in = total(F.when(passes_filters, row_weight))
        passes_filters &= rule
        stages.append(
            F.struct(
                F.lit(stage_no).alias("stage_no"),
                F.lit(stage).alias("stage"),
                rows_in.alias("rows_in"),
                total(F.when(passes_filters, row_weight)).alias("rows_out"),
            )
        )
    counts = df.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))
    return counts.withColumn("dropped", F.col("rows_in") - F.col("rows_out"))
