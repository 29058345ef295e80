"""Ridge regression of log duration on campaign and banner.

The fit needs only the view count and the sum of log durations per campaign and banner. Given the
campaign effects, each banner effect has a closed form. Substituting it into the normal equations leaves a
system in the campaign effects alone, in which campaigns are coupled only through shared banners. It is
solved by matrix-free conjugate gradient using joins, so no vector is collected to the driver.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.measures import (
    all_not_null,
    has_plausible_duration,
    has_valid_banner_id,
    view_duration,
)
from viewmill.scratch import materialize, materialize_with_metrics
from viewmill.sources.tables import read_views

PENALTY = 10.0

# Convergence threshold: iterate until every effect is guaranteed to be within this distance of the optimum.
TOLERANCE = 0.004

_MAX_ITERATIONS = 1_000


def _coupling(shared_pairs: DataFrame, directions: DataFrame) -> DataFrame:
    """Multiply the shared-banner coupling matrix by the search direction, returning ``pull`` per campaign."""
    banner_shifts = (
        shared_pairs.join(directions.select("campaign_id", "direction"), "campaign_id")
        .groupBy("banner_id")
        .agg(F.sum(F.col("share") * F.col("direction")).alias("shift"))
    )
    joined = shared_pairs.join(banner_shifts, "banner_id")
    return joined.groupBy("campaign_id").agg(
        F.sum(F.col("views") * F.col("shift")).alias("pull")
    )


def _solve_campaign_effects(
    pair_stats: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for each campaign's ``effect`` using conjugate gradient with a Jacobi (diagonal) preconditioner.

    Each row is diagonally dominant by ``margin``, so the maximum of ``abs(residual) / margin``
    bounds the error of every effect.
    """
    views, share = F.col("views"), F.col("share")
    is_shared = views < F.col("banner_views")
    state = pair_stats.groupBy("campaign_id").agg(
        F.sum(views).alias("view_count"),
        (F.sum(views * (1 - share)) + penalty).alias("diagonal"),
        F.sum(F.when(is_shared, views * share).otherwise(0.0)).alias("own_pull"),
        ((F.sum(share) + 1) * penalty).alias("margin"),
        F.sum(F.col("excess") - share * F.col("banner_excess")).alias("residual"),
    )
    residual, diagonal, direction, matvec = map(
        F.col, ("residual", "diagonal", "direction", "image")
    )
    state = state.withColumns({"effect": F.lit(0.0), "direction": residual / diagonal})
    shared_pairs = materialize(
        pair_stats.filter(is_shared).select(
            "campaign_id", "banner_id", "views", "share"
        )
    )

    for _ in range(_MAX_ITERATIONS):
        state, metrics = materialize_with_metrics(
            state.join(_coupling(shared_pairs, state), "campaign_id", "left")
            .withColumn(
                "image",
                (diagonal + F.col("own_pull")) * direction - F.zeroifnull("pull"),
            )
            .drop("pull"),
            error=F.max(F.abs(residual) / F.col("margin")),
            curvature=F.sum(direction * matvec),
            residuals=F.sum(residual * residual / diagonal),
            mixed=F.sum(residual * matvec / diagonal),
            images=F.sum(matvec * matvec / diagonal),
        )
        if metrics["error"] is None or metrics["error"] <= tolerance:
            return state.select("campaign_id", "view_count", "effect")
        step_size = metrics["residuals"] / metrics["curvature"]
        beta = (
            1
            - step_size
            * (2 * metrics["mixed"] - step_size * metrics["images"])
            / metrics["residuals"]
        )
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        ).withColumn("direction", residual / diagonal + max(beta, 0.0) * direction)
    raise RuntimeError(
        f"the effects may still be off by {metrics['error']:.3g} after {_MAX_ITERATIONS} iterations"
    )


def fit_effects(
    views: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Estimate the multiplicative effect of each campaign and banner on view duration."""
    pair_stats, global_stats = materialize_with_metrics(
        views.filter(
            all_not_null("campaign_id")
            & has_valid_banner_id()
            & has_plausible_duration()
        )
        .groupBy("campaign_id", "banner_id")
        .agg(
            F.count("*").alias("views"), F.sum(F.log(view_duration())).alias("log_sum")
        ),
        mean=F.try_divide(F.sum("log_sum"), F.sum("views")),
    )
    pair_stats = pair_stats.withColumn(
        "excess", F.col("log_sum") - F.col("views") * (global_stats["mean"] or 0.0)
    )
    banners = pair_stats.groupBy("banner_id").agg(
        F.sum("views").alias("banner_views"), F.sum("excess").alias("banner_excess")
    )
    share = F.col("views") / (F.col("banner_views") + penalty)
    campaigns = _solve_campaign_effects(
        pair_stats.join(banners, "banner_id").withColumn("share", share),
        penalty,
        tolerance,
    )

    residual_sum = F.sum(F.col("excess") - F.col("views") * F.col("effect"))
    banners = (
        pair_stats.join(campaigns, "campaign_id")
        .groupBy("banner_id")
        .agg(
            F.sum("views").alias("view_count"),
            (residual_sum / (F.sum("views") + penalty)).alias("effect"),
        )
    )

    def to_duration_factors(effects: DataFrame, entity_kind: str) -> DataFrame:
        return effects.select(
            F.lit(entity_kind).alias("entity_kind"),
            F.col(f"{entity_kind}_id").alias("entity_id"),
            "view_count",
            F.exp("effect").alias("duration_factor"),
        )

    return to_duration_factors(campaigns, "campaign").unionByName(
        to_duration_factors(banners, "banner")
    )


def banner_campaign_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate campaign and banner effects on view duration, shrinking estimates based on few views."""
    return fit_effects(read_views(spark, data_dir))
