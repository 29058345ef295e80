"""Test models for convergence to known optima, holdout accuracy and data leakage."""

from datetime import date
from random import Random

import numpy
import pandas
import pytest
from pyspark.sql import functions as F

from tests.support import (
    read_deduplicated_views,
    assert_same_rows,
    create_df,
    make_archive_record,
    collect_sorted_rows,
    run_sql,
)
from viewmill import jobs, schemas
from viewmill.plans.models import rhythms
from viewmill.plans.models.effects import PENALTY, fit_effects
from viewmill.plans.models.forecast import FIRST_FORECAST_DAY, forecast_hours
from viewmill.plans.models.long_views import TRAIN_BEFORE, score_long_views
from viewmill.plans.models.nowcast import nowcast_days
from viewmill.plans.models.rhythms import cluster_hourly_profiles
from viewmill.sources.tables import read_campaigns, read_views
from viewmill.sql import expand_shared_definitions


def solve_ridge_factors(views_df: pandas.DataFrame) -> list[tuple]:
    """Solve the ridge regression in closed form, with one-hot encoded banners and campaigns."""
    views_df = views_df[
        views_df.campaign_id.notna()
        & views_df.banner_id.between(1, 100_000)
        & views_df.duration.between(1, 1_800)
    ]
    design_df = pandas.concat(
        {
            kind: pandas.get_dummies(views_df[f"{kind}_id"])
            for kind in ("banner", "campaign")
        },
        axis=1,
    )
    matrix = design_df.to_numpy(float)
    log_durations = numpy.log(views_df.duration.to_numpy())
    regularized_gram = matrix.T @ matrix + PENALTY * numpy.eye(matrix.shape[1])
    effects = numpy.linalg.solve(
        regularized_gram, matrix.T @ (log_durations - log_durations.mean())
    )
    return [
        (*entity, design_df[entity].sum(), pytest.approx(factor, rel=0.005))
        for entity, factor in zip(design_df.columns, numpy.exp(effects))
    ]


def test_effects_match_closed_form_ridge_solution(spark, odd_dir):
    assert collect_sorted_rows(
        jobs.banner_campaign_effects(spark, odd_dir)
    ) == solve_ridge_factors(read_deduplicated_views(odd_dir))


def test_effects_converge_with_collinear_campaigns_and_banners(spark):
    rng = Random(0)
    samples = [
        (campaign_id, campaign_id + offset, rng.randint(1, 1_800))
        for campaign_id in range(1, 9)
        for offset in (0, 1)
    ]
    views_df = pandas.DataFrame(
        samples * 2_000, columns=["campaign_id", "banner_id", "duration"]
    )
    rows = [
        make_archive_record("a", 0, duration, campaign_id, banner_id)
        for campaign_id, banner_id, duration in samples
    ]
    assert collect_sorted_rows(
        fit_effects(create_df(spark, rows * 2_000, schemas.ARCHIVED_VIEW))
    ) == solve_ridge_factors(views_df)


def compute_profiles(data_dir: str) -> pandas.DataFrame:
    views_df = read_deduplicated_views(data_dir).dropna(
        subset=["campaign_id", "end_timestamp"]
    )
    counts_df = pandas.crosstab(views_df.campaign_id, views_df.end_timestamp.dt.hour)
    counts_df = counts_df[counts_df.sum(axis=1) >= 20]
    return counts_df.div(counts_df.sum(axis=1), axis=0)


def test_campaigns_are_assigned_to_nearest_centroid(spark, data_dir):
    profiles_df = compute_profiles(data_dir)
    clusters_df = (
        jobs.campaign_daypart_clusters(spark, data_dir)
        .toPandas()
        .set_index("campaign_id")
        .sort_index()
    )
    assert list(clusters_df.index) == list(profiles_df.index)
    assert set(clusters_df.cluster_no) == {1, 2, 3, 4}
    centroids = profiles_df.groupby(clusters_df.cluster_no.to_numpy()).mean().to_numpy()
    distances = numpy.linalg.norm(profiles_df.to_numpy()[:, None] - centroids, axis=2)
    assert clusters_df.distance.to_numpy() == pytest.approx(
        distances[range(len(clusters_df)), clusters_df.cluster_no - 1], abs=1e-9
    )
    assert clusters_df.distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )
    assert (clusters_df.distance**2).sum() <= 0.7 * (
        (profiles_df - profiles_df.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_is_deterministic(spark, sample_dir):
    views_df = read_views(spark, sample_dir)
    assert_same_rows(
        cluster_hourly_profiles(views_df.repartition(3)),
        cluster_hourly_profiles(views_df),
    )


@pytest.mark.parametrize("campaigns", [1, 3])
def test_identical_hourly_profiles_form_one_cluster(spark, campaigns):
    rows = [
        make_archive_record("a", 0, 1, campaign_id) for campaign_id in range(campaigns)
    ] * 20
    actual = collect_sorted_rows(
        cluster_hourly_profiles(create_df(spark, rows, schemas.ARCHIVED_VIEW))
    )
    assert actual == [(campaign_id, 20, 1, 0.0) for campaign_id in range(campaigns)]


def test_clustering_raises_if_not_converged(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(rhythms, "_MOST_PASSES", 1)
    with pytest.raises(RuntimeError, match="still changing"):
        jobs.campaign_daypart_clusters(spark, odd_dir)


def load_views_with_networks(data_dir: str) -> pandas.DataFrame:
    query = "WITH ${views}, ${networks} FROM views JOIN networks USING (campaign_id) WHERE end_timestamp NOT NULL"
    views_df = run_sql(data_dir, expand_shared_definitions(query)).to_pandas()
    return views_df.assign(
        trains=views_df[["end_timestamp", "received_at"]].max(axis=1) < "2025-03-15"
    )


def test_forecast_covers_every_hour_for_every_known_network(spark, data_dir):
    views_df = load_views_with_networks(data_dir)
    hourly_counts = views_df.groupby(
        ["network_id", views_df.end_timestamp.dt.floor("h").dt.tz_localize("UTC")]
    ).size()
    hours = pandas.date_range("2025-03-15", periods=48, freq="h", tz="UTC")
    forecast_rows = collect_sorted_rows(jobs.forecast_network_views(spark, data_dir))
    network_ids = sorted(set(views_df[views_df.trains].network_id))
    assert [row[:3] for row in forecast_rows] == [
        (network_id, hour, hourly_counts.get((network_id, hour), 0))
        for network_id in network_ids
        for hour in hours
    ]
    assert all(0 <= row[3] < numpy.inf for row in forecast_rows)


def test_forecast_outperforms_mean_baseline(spark, sample_dir):
    forecast_df = jobs.forecast_network_views(spark, sample_dir).toPandas()
    baseline = forecast_df.network_id.map(
        load_views_with_networks(sample_dir).groupby("network_id").trains.sum() / 288
    )
    assert (
        forecast_df.forecast_views - forecast_df.actual_views
    ).abs().sum() <= 0.8 * (baseline - forecast_df.actual_views).abs().sum()


def test_forecast_zero_fills_missing_days_and_has_unbounded_lookback(spark):
    days_ago = {10: [3], 20: [1, 2, 3, 4, 5, 6, 7, 8, 9], 30: [20_000]}
    rows = [
        make_archive_record("a", 0, -86_400 * day, campaign_id)
        for campaign_id, days in days_ago.items()
        for day in days
    ] * 100
    campaigns_df = create_df(
        spark,
        [(campaign_id, campaign_id, None) for campaign_id in days_ago],
        schemas.CAMPAIGN,
    )
    forecast_df = forecast_hours(
        create_df(spark, rows, schemas.ARCHIVED_VIEW),
        campaigns_df,
        date(2025, 3, 17),
        1,
    )
    # Weights for a Monday forecast: Sunday = 1, Saturday = 0.5 ** (1 / 5), Friday (a weekday) = 2 * 0.5 ** (2 / 5).
    assert collect_sorted_rows(
        forecast_df.groupBy("network_id").max("forecast_views")
    ) == [(10, 44.761), (20, 100.0), (30, 0.0)]


def test_forecast_ignores_views_after_training_cutoff(spark, odd_dir):
    views_df = read_views(spark, odd_dir)
    campaigns_df = read_campaigns(spark, odd_dir)
    train_df = views_df.where(
        "greatest(end_timestamp, received_at) < timestamp '2025-03-15 00:00:00Z'"
    )
    forecasts = [
        forecast_hours(df, campaigns_df, FIRST_FORECAST_DAY, 2).drop("actual_views")
        for df in (views_df, train_df)
    ]
    assert_same_rows(*forecasts)


def load_scored_views(spark, data_dir: str) -> pandas.DataFrame:
    views_df = read_deduplicated_views(data_dir)
    valid_df = views_df[
        views_df.campaign_id.notna() & views_df.duration.between(1, 1_800)
    ]
    return valid_df.merge(
        jobs.predict_long_views(spark, data_dir).toPandas(),
        "outer",
        "view_id",
        validate="1:1",
    )


def test_scores_only_holdout_views_with_probabilities_strictly_between_zero_and_one(
    spark, data_dir
):
    views_df = load_scored_views(spark, data_dir)
    holdout_df = views_df[views_df.received_at >= "2025-03-14"]
    assert views_df.long_probability.count() == len(holdout_df)
    assert holdout_df.long_probability.between(0, 1, inclusive="neither").all()
    assert (holdout_df.is_long == (holdout_df.duration >= 30)).all()


def test_predictions_outperform_long_view_base_rate(spark, sample_dir):
    views_df = load_scored_views(spark, sample_dir)
    train_df = views_df[views_df.is_long.isna()]
    holdout_df = views_df[views_df.is_long.notna()]

    def log_loss(probability) -> float:
        return -numpy.log(
            numpy.where(holdout_df.duration >= 30, probability, 1 - probability)
        ).mean()

    assert log_loss(holdout_df.long_probability) <= 0.95 * log_loss(
        (train_df.duration >= 30).mean()
    )


def test_predictions_have_no_target_leakage(spark, odd_dir):
    views_df = read_views(spark, odd_dir)
    scored_df = score_long_views(views_df, TRAIN_BEFORE).drop("is_long")
    truncated_end = F.when(
        F.col("received_at") >= TRAIN_BEFORE,
        F.timestamp_seconds(F.unix_seconds("start_timestamp") + 1),
    )
    truncated_df = views_df.withColumn(
        "end_timestamp", truncated_end.otherwise(F.col("end_timestamp"))
    )
    assert_same_rows(
        score_long_views(truncated_df, TRAIN_BEFORE)
        .drop("is_long")
        .join(scored_df, "view_id", "semi"),
        scored_df,
    )


def test_nowcast_reports_on_time_and_final_counts(spark, data_dir):
    views_df = read_deduplicated_views(data_dir).dropna(
        subset=["campaign_id", "end_timestamp"]
    )
    is_on_time = views_df.received_at < views_df.end_timestamp.dt.floor(
        "min"
    ) + pandas.Timedelta(seconds=70)
    daily_counts_df = is_on_time.groupby(
        [views_df.campaign_id, views_df.end_timestamp.dt.date]
    ).agg(["sum", "size"])
    expected = [
        (*key, *counts)
        for key, *counts in daily_counts_df.itertuples()
        if key[1] >= date(2025, 3, 12) and counts[0]
    ]
    actual = collect_sorted_rows(jobs.nowcast_final_counts(spark, data_dir))
    assert [row[:4] for row in actual] == expected
    assert all(
        on_time_count <= estimate < numpy.inf
        for _, _, on_time_count, _, estimate in actual
    )


def test_nowcast_outperforms_on_time_count_baseline(spark, sample_dir):
    nowcast_df = jobs.nowcast_final_counts(spark, sample_dir).toPandas()
    errors = [
        numpy.linalg.norm(nowcast_df[column] - nowcast_df.final_count)
        for column in ("estimated_count", "prompt_count")
    ]
    assert errors[0] <= 0.9 * errors[1]


def test_nowcast_learns_per_campaign_lateness_from_history_only(spark):
    yesterday = -86_400
    historical_rows = [
        make_archive_record("a", 0, yesterday, 10),
        make_archive_record("a", 0, yesterday, 20),
        make_archive_record("a", 0, yesterday, 20, received=-60),
    ]
    current_rows = [
        make_archive_record("a", 0, 5, 10),
        make_archive_record("a", 0, 5, 20),
        make_archive_record("a", 0, 5, 10, received=5_000),
    ]
    actual = collect_sorted_rows(
        nowcast_days(
            create_df(
                spark, historical_rows * 500 + current_rows * 50, schemas.ARCHIVED_VIEW
            ),
            date(2025, 3, 17),
        )
    )
    assert [row[-1] for row in actual] == pytest.approx([50, 100], rel=0.02)
