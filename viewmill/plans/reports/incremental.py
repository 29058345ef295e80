"""An hourly report maintained by incremental upserts."""

import json
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.clock import DAY, HOUR, period_index, period_start
from viewmill.functions.measures import (
    merge_partial_aggregates,
    all_not_null,
    mean_duration,
    partial_aggregates,
)
from viewmill.operators.dedup import get_unique_views, filter_new_views
from viewmill.paths import SharedPath
from viewmill.scratch import materialize_with_metrics, output_folder
from viewmill.sinks.tables import AppendTable, PartitionedTable
from viewmill.sources.tables import read_view_log

LOAD_CUTOFFS = (datetime(2025, 3, 10, tzinfo=UTC), datetime(2025, 3, 14, tzinfo=UTC))

_SEEN_VIEWS_SCHEMA = "view_id string, campaign_id int, start_timestamp timestamp, end_timestamp timestamp"
_HOURLY_SCHEMA = """
    campaign_id int, hour_start timestamp, total_count bigint, avg_duration double,
    first_load int, last_load int, timed_count bigint, total_seconds double
"""


class HourlyReport:
    """A report backed by two tables: the views first seen in each load, and hourly aggregates partitioned by day.

    Both are versioned by load number, so rerunning a load is idempotent, even if it failed between the two writes.
    """

    def __init__(self, folder: SharedPath):
        self.seen = AppendTable(folder / "seen_views", _SEEN_VIEWS_SCHEMA)
        self.hours = PartitionedTable(folder / "hours", _HOURLY_SCHEMA)

    def apply(self, load_no: int, view_log: DataFrame) -> None:
        """Upsert hourly aggregates for a load's new views, rewriting only the affected day partitions.

        The load's ids and views are read in separate scans, so ``view_log`` must not change during the call.
        """
        seen_loads = self.seen.steps()
        completed_loads = self.hours.steps()
        if load_no in completed_loads:
            return
        conflicts = [
            step
            for step in seen_loads
            if step > load_no or (step < load_no and step not in completed_loads)
        ]
        if conflicts:
            raise ValueError(
                f"loads must be finished in order, and {load_no} conflicts with {conflicts}"
            )
        if load_no not in seen_loads:
            views = get_unique_views(view_log)
            self.seen.publish(
                (
                    filter_new_views(views, self.seen.read_steps(seen_loads), view_log)
                    if seen_loads
                    else views
                ),
                load_no,
            )

        updates = (
            self.seen.read_steps([load_no])
            .filter(all_not_null("campaign_id", "end_timestamp"))
            .groupBy(
                "campaign_id", period_start("end_timestamp", HOUR).alias("hour_start")
            )
            .agg(
                *partial_aggregates(),
                F.lit(load_no).alias("first_load"),
                F.lit(load_no).alias("last_load"),
            )
        )
        day = period_index("hour_start", DAY)
        updates, metrics = materialize_with_metrics(
            updates, days=F.to_json(F.collect_set(day))
        )
        affected_days = set(json.loads(metrics["days"]))
        merged = (
            updates.unionByName(self.hours.read(affected_days).drop("avg_duration"))
            .groupBy("campaign_id", "hour_start")
            .agg(
                *merge_partial_aggregates(),
                F.min("first_load").alias("first_load"),
                F.max("last_load").alias("last_load"),
            )
        )
        self.hours.replace(
            affected_days,
            merged.withColumns({"avg_duration": mean_duration(), "part": day}),
            load_no,
        )

    def read(self) -> DataFrame:
        return self.hours.read().drop("timed_count", "total_seconds")


def report_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Load the archive into an hourly report incrementally. Late views update past hours; duplicates are ignored."""
    report = HourlyReport(output_folder(spark, table_dir, "hourly"))
    view_log = read_view_log(spark, data_dir)
    for load_no, (since, until) in enumerate(pairwise([None, *cuts, None]), start=1):
        load = view_log.filter(F.col("received_at") >= since) if since else view_log
        report.apply(
            load_no, load.filter(F.col("received_at") < until) if until else load
        )
    return report.read()
