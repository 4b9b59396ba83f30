"""Customer churn, segment monitoring and card fraud analytics on PySpark.

See :mod:`ebbwatch.jobs` for end-to-end jobs, :mod:`ebbwatch.plans` for predefined queries, and
:mod:`ebbwatch.operators` for individual transformations to apply to your own DataFrames.
"""

__version__ = "0.1.0"
