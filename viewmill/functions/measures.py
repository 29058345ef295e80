"""Column expressions for the view metrics used in reports."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmill.schemas import FIRST_BANNER_ID, LAST_BANNER_ID

# Senders cap views at 30 minutes; longer durations indicate a faulty clock.
MAX_VIEW_SECONDS = 1_800

# Distinct counts are estimated with 2**14 HyperLogLog registers: 16 KB at most, 0.8% standard error.
SKETCH_PRECISION = 14

PARTIAL_AGGREGATE_COLUMNS = ("total_count", "timed_count", "total_seconds")


def all_not_null(*col_names: str) -> Column:
    """Check that none of the columns is null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def is_countable() -> Column:
    """Check that the record has the fields the report requires: view_id, campaign_id and end_timestamp."""
    return all_not_null("view_id", "campaign_id", "end_timestamp")


def view_duration() -> Column:
    """Return end time minus start time, each floored to whole seconds. Negative durations are preserved."""
    return F.unix_seconds("end_timestamp") - F.unix_seconds("start_timestamp")


def has_plausible_duration() -> Column:
    """Check that the view duration is between one second and ``MAX_VIEW_SECONDS``, inclusive."""
    return view_duration().between(1, MAX_VIEW_SECONDS)


def has_valid_banner_id() -> Column:
    """Check that banner_id is in the valid range, which excludes placeholder values."""
    return F.col("banner_id").between(FIRST_BANNER_ID, LAST_BANNER_ID)


def partial_aggregates() -> list[Column]:
    """Return additive view aggregates that, unlike a rounded mean, can be re-aggregated.

    Seconds are summed as doubles, which are exact up to 2**53 and do not overflow on views that start in 1970.
    """
    return [
        F.count("view_id").alias("total_count"),
        F.count(view_duration()).alias("timed_count"),
        F.sum(view_duration().cast("double")).alias("total_seconds"),
    ]


def merge_partial_aggregates() -> list[Column]:
    """Return aggregate expressions that merge rows produced by ``partial_aggregates``."""
    return [F.sum(name).alias(name) for name in PARTIAL_AGGREGATE_COLUMNS]


def mean_duration(
    seconds: Column | str = "total_seconds", count: Column | str = "timed_count"
) -> Column:
    """Return the mean duration rounded to two decimals (ties away from zero), or null if no view has a duration."""
    return F.round(F.try_divide(seconds, count), 2)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count of a HyperLogLog sketch, independent of input order, duplicates and partitioning.

    An incrementally built sketch keeps a running estimate that depends on its update history. A merged sketch
    is estimated from its registers alone, so the sketch is unioned with itself first.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def smoothed_rate(
    successes: Column, trials: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Return the success rate, smoothed toward ``prior`` by ``prior_weight`` pseudo-trials. Null counts become 0."""
    return (F.zeroifnull(successes) + prior * prior_weight) / (
        F.zeroifnull(trials) + prior_weight
    )
