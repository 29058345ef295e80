"""Predict the probability of a long view from features available when the view starts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.measures import (
    all_not_null,
    has_plausible_duration,
    smoothed_rate,
    view_duration,
)
from viewmill.operators.joins import broadcast_if_small
from viewmill.scratch import materialize, materialize_with_metrics
from viewmill.sources.tables import read_views

TRAIN_BEFORE = datetime(2025, 3, 14, tzinfo=UTC)
LONG_VIEW_SECONDS = 30

# Prior weights (pseudo-counts): the number of views at which an observed rate has the same weight as its prior.
# A campaign's prior is the global rate; a banner's prior is its campaign's rate.
CAMPAIGN_PRIOR_VIEWS = 5
BANNER_PRIOR_VIEWS = 8

_PROBABILITY_EPSILON = 1e-6


def score_long_views(views: DataFrame, train_before: datetime) -> DataFrame:
    """Train on the views received before ``train_before`` and score the rest.

    The predicted probability is the long-view rate of the campaign-banner pair, smoothed towards the campaign
    rate, which is in turn smoothed towards the global rate. Unseen keys fall back to the parent level.
    """
    examples = materialize(
        views.filter(all_not_null("campaign_id") & has_plausible_duration()).select(
            # Training rows don't need an ID, and nulling it makes them very cheap to store.
            F.when(F.col("received_at") >= train_before, F.col("view_id")).alias(
                "view_id"
            ),
            "campaign_id",
            "banner_id",
            (view_duration() >= LONG_VIEW_SECONDS).alias("is_long"),
        )
    )
    banner_counts, global_stats = materialize_with_metrics(
        examples.filter(F.isnull("view_id"))
        .groupBy("campaign_id", "banner_id")
        .agg(
            F.count_if("is_long").alias("banner_long"),
            F.count("*").alias("banner_views"),
        ),
        share=smoothed_rate(
            F.sum("banner_long"), F.sum("banner_views"), prior=0.5, prior_weight=2
        ),
    )
    campaign_rate = smoothed_rate(
        F.sum("banner_long"),
        F.sum("banner_views"),
        global_stats["share"],
        CAMPAIGN_PRIOR_VIEWS,
    )
    campaign_stats = banner_counts.groupBy("campaign_id").agg(
        campaign_rate.alias("campaign_share")
    )

    prior = F.coalesce("campaign_share", F.lit(global_stats["share"]))
    probability = smoothed_rate(
        F.col("banner_long"), F.col("banner_views"), prior, BANNER_PRIOR_VIEWS
    )
    probability = F.greatest(
        F.least(probability, F.lit(1 - _PROBABILITY_EPSILON)),
        F.lit(_PROBABILITY_EPSILON),
    )
    return (
        examples.filter(all_not_null("view_id"))
        .join(broadcast_if_small(campaign_stats), "campaign_id", "left")
        .join(broadcast_if_small(banner_counts), ["campaign_id", "banner_id"], "left")
        .select("view_id", "is_long", probability.alias("long_probability"))
    )


def predict_long_views(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability of lasting at least 30 seconds for each view received after the training period."""
    return score_long_views(read_views(spark, data_dir), train_before)
