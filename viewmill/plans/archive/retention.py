"""Archive retention: bound the archive's size by rolling up expired views into daily totals."""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill import schemas
from viewmill.functions.clock import DAY, period_index, utc_date
from viewmill.functions.measures import all_not_null, view_duration
from viewmill.operators.dedup import get_unique_views
from viewmill.operators.joins import (
    broadcast_if_small,
    bloom_filter_by_keys,
    estimate_row_bytes,
)
from viewmill.paths import SharedPath
from viewmill.scratch import materialize_with_metrics, output_folder
from viewmill.sinks.tables import PartitionedTable, SnapshotTable
from viewmill.sources.tables import read_view_log

CUTOFFS = (date(2025, 3, 7), date(2025, 3, 10))

_KEYS = ["campaign_id", "view_day"]
_TOTALS_SCHEMA = "campaign_id int, view_day date, expired_views bigint, expired_durations bigint, expired_seconds bigint"


def _aggregate_by_campaign_day(
    df: DataFrame, *extra_keys: str, **metrics: Column
) -> DataFrame:
    grouped = df.groupBy(
        "campaign_id", utc_date("end_timestamp").alias("view_day"), *extra_keys
    )
    return grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))


def _sum_metrics(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in df.columns
        if name not in _KEYS
    )
    return df.groupBy(*_KEYS).agg(*sum_exprs)


def _with_day_partition(records: DataFrame) -> DataFrame:
    return records.withColumn("part", period_index("received_at", DAY))


def _aggregate_expiring_views(
    expiring_records: DataFrame, newer_records: DataFrame
) -> DataFrame:
    """Aggregate expiring views and find their newer duplicates, reusing the deduplication shuffle for both.

    A view with newer duplicates is aggregated separately. It gets one row per ``part`` containing a duplicate, with
    its ID in ``copied_id``. Each of these rows repeats the view's metrics, and ``copy_no`` numbers them from 1.
    """
    candidate_duplicates = (
        bloom_filter_by_keys(
            _with_day_partition(newer_records), expiring_records, "view_id"
        )
        .select(F.col("view_id").alias("copied_id"), "part")
        .distinct()
        .withColumn(
            "copy_no",
            F.row_number().over(Window.partitionBy("copied_id").orderBy("part")),
        )
    )
    return _aggregate_by_campaign_day(
        get_unique_views(expiring_records).join(
            candidate_duplicates, F.col("view_id") == F.col("copied_id"), "left"
        ),
        *candidate_duplicates.columns,
        expired_views=F.count("*"),
        expired_durations=F.count(view_duration()),
        expired_seconds=F.sum(view_duration()),
    )


class RetainedArchive:
    """An archive made up of two tables: records partitioned by received date, and totals for expired views.

    Steps are numbered by the cutoff's epoch day. Totals are published first and take effect only once the records
    table reaches the same step, so an interrupted or retried expiration never loses or double-counts a view.
    """

    def __init__(self, folder: SharedPath):
        self.records = PartitionedTable(
            folder / "records", schemas.ARCHIVED_VIEW.toDDL()
        )
        self.totals = SnapshotTable(folder / "totals", _TOTALS_SCHEMA)

    def create(self, view_log: DataFrame) -> None:
        self.records.replace((), _with_day_partition(view_log), 0)

    def _current_totals(self) -> DataFrame:
        return self.totals.read_steps(self.records.steps()[1:][-1:])

    def expire(self, cutoff: date) -> None:
        """Roll up views received before ``cutoff`` and delete their records, including newer duplicates.

        Partitions before the cutoff are dropped. The rest are rewritten only if they contain such a duplicate.
        """
        cutoff_day = (cutoff - date(1970, 1, 1)).days
        if cutoff_day <= self.records.steps()[-1]:
            return
        days = self.records.parts()
        expired_days = {day for day in days if day < cutoff_day}
        expiring = _aggregate_expiring_views(
            self.records.read(expired_days), self.records.read(days - expired_days)
        )
        is_duplicate = all_not_null("copied_id")
        expiring, metrics = materialize_with_metrics(
            expiring,
            days=F.to_json(F.collect_set("part")),
            id_bytes=F.zeroifnull(
                F.sum(
                    F.when(
                        is_duplicate, estimate_row_bytes(expiring.select("copied_id"))
                    )
                )
            ),
        )
        if not self.totals.has_step(cutoff_day):
            new_totals = expiring.filter(F.zeroifnull("copy_no") <= 1).select(
                *self.totals.schema.names
            )
            self.totals.publish(
                _sum_metrics(new_totals, self._current_totals()), cutoff_day
            )

        affected_days = set(json.loads(metrics["days"]))
        duplicates = expiring.filter(is_duplicate)
        dup_ids = broadcast_if_small(
            duplicates.select(F.col("copied_id").alias("view_id")),
            size=metrics["id_bytes"],
        )
        remaining = self.records.read(affected_days).join(
            dup_ids, "view_id", "left_anti"
        )
        self.records.replace(
            expired_days | affected_days, _with_day_partition(remaining), cutoff_day
        )

    def summary(self) -> DataFrame:
        """Return expired totals and remaining view and row counts per campaign and view end date."""
        records = self.records.read()
        views = _aggregate_by_campaign_day(
            get_unique_views(records), remaining_views=F.count("*")
        )
        return _sum_metrics(
            self._current_totals(),
            views,
            _aggregate_by_campaign_day(records, remaining_rows=F.count("*")),
        )


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    cutoffs: Sequence[date] = CUTOFFS,
) -> DataFrame:
    """Write the archive, then replace the records that expire at each cutoff with daily campaign totals.

    The tables are written to a new subdirectory, so only files created by this run are deleted.
    """
    folder = output_folder(spark, table_dir, "retention").new_subfolder("archive")
    archive = RetainedArchive(folder)
    archive.create(read_view_log(spark, data_dir))
    for cutoff in cutoffs:
        archive.expire(cutoff)
        for partition_path in archive.records.superseded():
            folder.remove(partition_path)
    return archive.summary()
