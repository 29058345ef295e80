"""Inactivity alerts for campaigns that stop sending views.

Each micro-batch adds one step to the alert table. A step stores every campaign's latest activity, flagged if it
is old enough to open an alert. It also stores the *history* of a range of batches: the inactivity gaps that closed
in them, and activity that arrived too late to prevent an alert. As in a Fenwick tree, the length of the n-th
batch's range is the largest power of two that divides n. The history of n batches therefore spans one step per
set bit of n, so batches and readers only need to read O(log n) steps.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewmill import schemas
from viewmill.functions.clock import period_index
from viewmill.functions.measures import all_not_null
from viewmill.paths import SharedPath
from viewmill.settings import Settings
from viewmill.sinks.tables import BatchTable
from viewmill.streaming.inputs import read_decoded_stream
from viewmill.streaming.replay import IncrementalReplay
from viewmill.streaming.runtime import start

INACTIVITY_THRESHOLD_SECONDS = 180

_ALERTS_SCHEMA = (
    "campaign_id int, silent_since timestamp, resumed_at timestamp, is_alert boolean"
)


def _alert_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(SharedPath(spark, path), _ALERTS_SCHEMA)


def _get_latest_activity(alert_batch: DataFrame) -> DataFrame:
    return alert_batch.filter(F.isnull("resumed_at"))


def _read_history(table: BatchTable, since: int, until: int) -> DataFrame:
    """Read the closed gaps and late activity for batches ``since`` (inclusive) to ``until`` (exclusive)."""
    batch_ids = []
    while until > since:
        batch_ids.append(until - 1)
        until &= until - 1
    return table.read_steps(batch_ids).filter(all_not_null("resumed_at"))


def _aggregate_activity_spans(activity: DataFrame, seconds: int) -> DataFrame:
    """Return each campaign's first and last activity per time bucket of ``seconds``.

    A gap within a single bucket can never exceed the threshold.
    """
    return activity.groupBy(
        "campaign_id", period_index("seen_at", seconds).alias("period")
    ).agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.max("judged_until").alias("judged_until"),
    )


def _build_alert_batch(spans: DataFrame, seconds: int) -> DataFrame:
    latest_micros = spans.agg(F.max(F.unix_micros("last_seen"))).first()[0]
    campaign_window = Window.partitionBy("campaign_id")
    # A lagging topic partition can deliver activity for a time range that earlier batches already evaluated.
    spans = spans.withColumn(
        "judged_until", F.max("judged_until").over(campaign_window)
    )
    late_spans = spans.filter(F.col("first_seen") < F.col("judged_until"))
    current_spans = spans.filter(
        F.isnull("judged_until") | (F.col("last_seen") >= F.col("judged_until"))
    )
    gaps = current_spans.select(
        "campaign_id",
        F.col("last_seen").alias("silent_since"),
        F.lead("first_seen")
        .over(campaign_window.orderBy("period"))
        .alias("resumed_at"),
    )
    gap_micros = F.coalesce(
        F.unix_micros("resumed_at"), F.lit(latest_micros)
    ) - F.unix_micros("silent_since")
    flagged_gaps = gaps.withColumn("is_alert", gap_micros > seconds * 1_000_000)
    late_activity = late_spans.select(
        "campaign_id", "first_seen", "last_seen", F.lit(False)
    )
    return flagged_gaps.filter(F.col("is_alert") | F.isnull("resumed_at")).union(
        late_activity
    )


def start_silence_alerts(
    spark: SparkSession, settings: Settings, seconds: int = INACTIVITY_THRESHOLD_SECONDS
) -> StreamingQuery:
    """Open an alert when a campaign's last activity is more than ``seconds`` behind another campaign's.

    Any record with a campaign_id counts as activity at its arrival time, including duplicates.
    """
    unused_fields = [name for name in schemas.VIEW.names if name != "campaign_id"]
    records = read_decoded_stream(
        spark, settings, ["msg_timestamp"], unused_fields
    ).filter(all_not_null("campaign_id"))
    activity = records.select("campaign_id", F.col("msg_timestamp").alias("seen_at"))
    table = _alert_table(spark, settings.output_dir)

    def update_alerts(batch: DataFrame, batch_id: int) -> None:
        if table.has_step(batch_id):
            return
        prior_state = _get_latest_activity(table.read_previous(batch_id)).select(
            "campaign_id",
            *(
                F.col("silent_since").alias(name)
                for name in ("seen_at", "judged_until")
            ),
        )
        spans = _aggregate_activity_spans(
            batch.unionByName(prior_state, allowMissingColumns=True), seconds
        ).persist()
        history = _read_history(table, since=batch_id & (batch_id + 1), until=batch_id)
        try:
            table.publish(
                _build_alert_batch(spans, seconds).unionByName(history), batch_id
            )
        finally:
            spans.unpersist()

    return start(spark, activity.writeStream.foreachBatch(update_alerts), settings)


def _get_closed_gaps(history: DataFrame, seconds: int) -> DataFrame:
    """Subtract late activity from the closed gaps and return the remaining intervals longer than ``seconds``."""
    weight = F.when(F.col("is_alert"), 1).otherwise(-1)
    boundaries = F.array(
        F.struct(F.col("silent_since").alias("at"), weight.alias("change")),
        F.struct(F.col("resumed_at").alias("at"), (-weight).alias("change")),
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("at", "change")
    intervals = history.select("campaign_id", F.inline(boundaries)).select(
        "campaign_id",
        F.col("at").alias("silent_since"),
        F.lead("at").over(campaign_window).alias("resumed_at"),
        F.sum("change").over(campaign_window).alias("level"),
    )
    gap_micros = F.unix_micros("resumed_at") - F.unix_micros("silent_since")
    return intervals.filter(
        (F.col("level") == 1) & (gap_micros > seconds * 1_000_000)
    ).drop("level")


def read_alerts(
    spark: SparkSession, path: str, seconds: int = INACTIVITY_THRESHOLD_SECONDS
) -> DataFrame:
    """Read all alerts; open ones have a null resumed_at. ``seconds`` must match the stream's threshold."""
    table = _alert_table(spark, path)
    latest_batch_id = table.newest_step()
    batch_count = 0 if latest_batch_id is None else latest_batch_id + 1
    open_alerts = (
        _get_latest_activity(table.read_previous(batch_count))
        .filter("is_alert")
        .drop("is_alert")
    )
    return _get_closed_gaps(_read_history(table, 0, batch_count), seconds).unionByName(
        open_alerts
    )


def stream_campaign_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert when a campaign is inactive for over three minutes, and close it when views resume."""
    with IncrementalReplay(spark, data_dir) as replay:
        return read_alerts(spark, replay.run(start_silence_alerts))
