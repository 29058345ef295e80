"""Exact integer quantiles, computed from value counts instead of sorted rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return one row per group and distinct ``value``, so that a skewed group is bounded by its cardinality.

    ``rows`` is the value's count, ``rows_up_to`` the running non-null count, and ``valued_rows`` the non-null total.
    """
    counts = df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("rows"))
    non_null_count = F.sum(F.when(F.col("value").isNotNull(), F.col("rows")))
    window_spec = Window.partitionBy(*keys).orderBy("value")
    return counts.withColumns(
        {
            "rows_up_to": non_null_count.over(
                window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "valued_rows": non_null_count.over(
                window_spec.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )


def percentile(percent: int) -> Column:
    """Aggregate ``cumulative_counts`` to the smallest value with at least ``percent`` of the rows at or below it."""
    return F.min(
        F.when(
            F.col("rows_up_to") * 100 >= F.col("valued_rows") * percent, F.col("value")
        )
    )


def median() -> Column:
    """Aggregate ``cumulative_counts`` to the median, averaging the two middle values for an even count."""
    upper_middle = F.min(
        F.when(F.col("rows_up_to") * 2 > F.col("valued_rows"), F.col("value"))
    )
    return (percentile(50) + upper_middle) / 2
