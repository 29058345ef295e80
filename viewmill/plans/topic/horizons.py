"""Compare deduplication horizons (the TTL of view ids in state) by missed duplicates and peak state size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.functions.clock import DAY, floor_div
from viewmill.functions.measures import all_not_null
from viewmill.operators.joins import broadcast_if_small
from viewmill.operators.running import with_preceding_aggregate
from viewmill.scratch import materialize, materialize_with_metrics
from viewmill.sources.tables import read_view_log

CANDIDATE_HORIZONS = (10, 60, 600, 3_600, 86_400, 259_200)

_MICROS_PER_SECOND = 1_000_000


def _bucket_seconds(horizon: int) -> int:
    """Return a divisor of the horizon near its square root, at most 60, to bound the peak tightly with few buckets."""
    return max(
        width
        for width in range(1, min(math.isqrt(horizon), 60) + 1)
        if horizon % width == 0
    )


def _state_deltas(horizons: Sequence[int]) -> Column:
    """Generate two rows per horizon: an id's insertion (sign 1) and its eviction ``after`` seconds later (sign -1)."""
    deltas = [
        {
            "horizon": horizon,
            "width": _bucket_seconds(horizon),
            "sign": sign,
            "after": delay,
        }
        for horizon in horizons
        for sign, delay in ((1, 0), (-1, horizon))
    ]
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(value).alias(name) for name, value in delta.items()))
                for delta in deltas
            )
        )
    )


def _find_peak_candidate_buckets(ids: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Return the time buckets that may contain a horizon's peak, with the state size just ``before`` each one.

    Per-bucket counts give the state size at the end of a bucket and an upper bound on the size within it. A bucket
    is a candidate if its upper bound is at least the largest end-of-bucket size.
    """
    changed_at = F.col("second") + F.col("after")
    buckets = materialize(
        ids.groupBy("second")
        .count()
        .select("second", "count", _state_deltas(horizons))
        .groupBy(
            "horizon",
            "width",
            (changed_at - F.pmod(changed_at, "width")).alias("bucket"),
        )
        .agg(
            F.sum(F.col("sign") * F.col("count")).alias("change"),
            F.sum(F.when(F.col("sign") == 1, F.col("count"))).alias("taken_in"),
        )
    )
    day = floor_div(F.col("bucket"), DAY)
    state_sizes = with_preceding_aggregate(
        buckets,
        "before",
        F.sum,
        "change",
        keys=["horizon"],
        order=["bucket"],
        block=day,
    )
    size_after = F.col("before") + F.col("change")
    state_sizes, max_sizes = materialize_with_metrics(
        state_sizes.fillna(0, ["before"]).filter(all_not_null("taken_in")),
        **{
            str(horizon): F.max(F.when(F.col("horizon") == horizon, size_after))
            for horizon in horizons
        },
    )
    peak_lower_bounds = F.create_map(
        *(
            F.lit(value)
            for horizon in horizons
            for value in (horizon, max_sizes[str(horizon)] or 0)
        )
    )
    return state_sizes.filter(
        F.col("before") + F.col("taken_in") >= peak_lower_bounds[F.col("horizon")]
    )


def _state_sizes_near_peak(ids: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Return the state size (``held``) at each change in the candidate buckets. The maximum is the exact peak."""
    ids = ids.select(
        "first_at", floor_div(F.col("first_at"), _MICROS_PER_SECOND).alias("second")
    )
    delay = F.when(F.col("sign") == 1, 0).otherwise(F.col("horizon")).cast("long")
    first_second = F.col("bucket") - delay
    bucket_lookup = (
        _find_peak_candidate_buckets(ids, horizons)
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .withColumn(
            "second",
            F.explode(F.sequence(first_second, first_second + F.col("width") - 1)),
        )
        .select("second", "horizon", "bucket", "before", "sign")
    )
    state_changes = (
        ids.join(broadcast_if_small(bucket_lookup), "second")
        .groupBy(
            "horizon",
            "bucket",
            "before",
            (F.col("first_at") + delay * _MICROS_PER_SECOND).alias("at"),
        )
        .agg(F.sum("sign").alias("change"))
    )
    state_size = F.col("before") + F.sum("change").over(
        Window.partitionBy("horizon", "bucket").orderBy("at")
    )
    return state_changes.select("horizon", state_size.alias("held"))


def weigh_horizons(
    view_log: DataFrame, horizons: Sequence[int] = CANDIDATE_HORIZONS
) -> DataFrame:
    """Compute missed duplicates and peak state size for each horizon, measured from an id's first receipt."""
    horizons = sorted(set(horizons))
    if not horizons or horizons[0] < 1:
        raise ValueError("horizons must be positive numbers of seconds")
    arrivals = view_log.filter(all_not_null("view_id")).select(
        "view_id", F.unix_micros("received_at").alias("at")
    )
    ids, metrics = materialize_with_metrics(
        arrivals.groupBy("view_id").agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.count("*").alias("copies"),
        )
        # Only ids with more than two records need to be joined back to their arrivals, so null out the rest.
        .withColumn("view_id", F.when(F.col("copies") > 2, F.col("view_id"))),
        repeats=F.sum(F.col("copies") - 1),
    )
    duplicates = ids.filter(F.col("copies") == 2).select(
        "first_at", F.col("last_at").alias("at")
    )
    duplicates = duplicates.unionByName(
        arrivals.join(ids, "view_id").select("first_at", "at")
    )
    ages = duplicates.select((F.col("at") - F.col("first_at")).alias("age"))

    horizon_aggregates = [
        F.struct(
            F.lit(horizon).alias("horizon_seconds"),
            F.lit(metrics["repeats"] or 0).cast("long").alias("repeat_rows"),
            F.count_if(F.col("age") >= horizon * _MICROS_PER_SECOND).alias(
                "missed_repeats"
            ),
            F.zeroifnull(
                F.max(F.when(F.col("horizon") == horizon, F.col("held")))
            ).alias("peak_ids"),
        )
        for horizon in horizons
    ]
    ages_and_sizes = ages.unionByName(
        _state_sizes_near_peak(ids, horizons), allowMissingColumns=True
    )
    return ages_and_sizes.agg(F.array(*horizon_aggregates).alias("outcomes")).select(
        F.inline("outcomes")
    )


def dedup_horizon_tradeoff(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = CANDIDATE_HORIZONS
) -> DataFrame:
    """Report the trade-off between missed duplicates and peak state size for each horizon, given in seconds."""
    return weigh_horizons(read_view_log(spark, data_dir), horizons)
