"""String formatting for report labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The churn report's version label: country, observation end date, forecast horizon in weeks.
# The start date is a fixed part of the label, not a filter.
MODEL_VERSION_FORMAT = "ML_%s_v2.0_01JAN2019_%s_PP_%dWeeks"


def model_version_tag(
    country: Column, observation_end: Column, weeks: int = 12
) -> Column:
    """A label such as ``ML_NL_v2.0_01JAN2019_5MAR2023_PP_12Weeks``."""
    end = F.upper(F.date_format(observation_end, "dMMMyyyy"))
    return F.format_string(MODEL_VERSION_FORMAT, country, end, F.lit(weeks))


def report_period(batch_date: Column, days: int = 180) -> Column:
    """Format the date range covered by a scoring batch, e.g. ``2024-07-06 to 2025-01-02``."""
    start_date = F.date_sub(batch_date, days)
    return F.concat(start_date.cast("string"), F.lit(" to "), batch_date.cast("string"))


def to_sorted_csv(values: Column) -> Column:
    """Sort a string array by code point and join it with commas; return null if it is empty."""
    return F.when(F.size(values) > 0, F.array_join(F.sort_array(values), ","))
