"""Customer lifetime value job: forecast each customer's sales from the tenants' invoice lines."""

import logging
from dataclasses import asdict
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs.churn import checked_lines
from ebbwatch.operators.invoices import purchases_before
from ebbwatch.operators.lifetime_value import (
    ONE_YEAR,
    VALUE_SCHEMA,
    Horizon,
    fit_and_value,
)
from ebbwatch.operators.rfm import compute_rfm_summary
from ebbwatch.operators.tenants import TenantInputs, Tenants, filter_by_tenant_ownership
from ebbwatch.sources.metrics import RunLog, create_metric_rows
from ebbwatch.sources.versioned import AppendTable

logger = logging.getLogger(__name__)


def run(
    inputs: TenantInputs,
    tenants: Tenants,
    as_of: date,
    folder: str,
    log: RunLog,
    horizon: Horizon = ONE_YEAR,
) -> DataFrame:
    """Refit the purchase and spend models, then write and return each eligible customer's value.

    Only closed months are used. Dormant customers are included, and each customer's purchases are
    aggregated across countries. ``log`` records both model summaries and the horizon. Values for
    other dates are retained in ``<folder>/customer_values``.
    """
    lines = filter_by_tenant_ownership(checked_lines(inputs, tenants), tenants)
    spark = lines.sparkSession
    summary = compute_rfm_summary(purchases_before(lines, as_of))
    values, purchase_fit, spend_fit = fit_and_value(summary, horizon)

    metrics = {"horizon": asdict(horizon)}
    for subject, fit in (("purchase_model", purchase_fit), ("spend_model", spend_fit)):
        metrics[subject] = fit.summary() if fit else {"customers": 0}
    logger.info("valuation: %s", metrics)
    metric_dfs = (
        create_metric_rows(spark, subject, stats) for subject, stats in metrics.items()
    )
    log.record("valuation", reduce(DataFrame.union, metric_dfs))

    _get_values_table(spark, folder).write(_to_date_key(as_of), values)
    return read_values(spark, folder, as_of)


def read_values(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Read customer values from the latest run, or the latest run on or before ``as_of``."""
    return _get_values_table(spark, folder).read_latest(
        None if as_of is None else _to_date_key(as_of) + 1
    )


def _get_values_table(spark: SparkSession, folder: str) -> AppendTable:
    return AppendTable(spark, f"{folder}/customer_values", VALUE_SCHEMA)


def _to_date_key(day: date) -> int:
    return int(f"{day:%Y%m%d}")
