"""Deduplicate views. Ids are compared as exact strings, and all null ids count as a single id.

A stuck producer can heavily skew the data towards one id, so every operator here deduplicates within
each task before shuffling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, TimestampType

from viewmill.operators.joins import bloom_filter_by_keys
from viewmill.scratch import materialize

ARCHIVE_ORDER = (
    "received_at",
    "start_timestamp",
    "end_timestamp",
    "banner_id",
    "campaign_id",
)
TOPIC_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")


def _invert_sort_order(value: Column, data_type: DataType) -> Column:
    """Invert the sort order of integers or timestamps without overflow. Applying it twice restores the value."""
    if isinstance(data_type, TimestampType):
        return F.timestamp_micros(F.bitwise_not(F.unix_micros(value)))
    if isinstance(data_type, IntegralType):
        return F.bitwise_not(value)
    raise TypeError(
        f"rows can be ordered by integers and instants, not by {data_type.simpleString()}"
    )


def keep_first(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by`` ascending with nulls last.

    Nulls sort first in struct comparisons. Taking the max over inverted sort columns therefore selects the
    right row without having to sort and shuffle extra null flags.
    """

    def invert_if_sort_column(value: Column, name: str) -> Column:
        return (
            _invert_sort_order(value, df.schema[name].dataType)
            if name in order_by
            else value
        ).alias(name)

    field_names = [
        *order_by,
        *(name for name in df.columns if name != key and name not in order_by),
    ]
    first_rows = df.groupBy(key).agg(
        F.max(
            F.struct(
                *(invert_if_sort_column(F.col(name), name) for name in field_names)
            )
        ).alias("first")
    )
    return first_rows.select(
        *(
            key if name == key else invert_if_sort_column(F.col("first")[name], name)
            for name in df.columns
        )
    )


def deduplicate_archive(view_log: DataFrame) -> DataFrame:
    """Return the first archived record for each view_id."""
    return keep_first(view_log, "view_id", ARCHIVE_ORDER)


def get_unique_views(view_log: DataFrame) -> DataFrame:
    """Return the first archived record for each non-null view_id."""
    return deduplicate_archive(view_log.filter(F.col("view_id").isNotNull()))


def deduplicate_topic_records(records: DataFrame) -> DataFrame:
    """Return the first decoded topic record for each view_id."""
    return keep_first(records, "view_id", TOPIC_ORDER)


def filter_new_views(
    incoming: DataFrame, existing: DataFrame, raw_records: DataFrame | None = None
) -> DataFrame:
    """Return incoming views whose ids are not in ``existing``. Only existing ids likely to match are shuffled.

    The incoming ids are needed before the full rows. If ``incoming`` was deduplicated from another DataFrame, pass
    that as ``raw_records``: the ids are read from it, and the join reuses the deduplication shuffle. It must return
    the same rows on every read. If it is omitted, ``incoming`` is materialized first.
    """
    if raw_records is None:
        incoming = raw_records = materialize(incoming)
    else:
        # Deduplication leaves the views partitioned and sorted by id, so a broadcast would only add a stage.
        incoming = incoming.hint("merge")
    return incoming.join(
        bloom_filter_by_keys(existing.select("view_id"), raw_records, "view_id"),
        "view_id",
        "left_anti",
    )


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so it would send every duplicate of a hot key to one
    task. Running this first reduces that to one row per batch without changing the result.
    """
    keys = list(keys)

    def keep_first_per_key(batches):
        import numpy
        import pyarrow

        for batch in batches:
            indexed_keys = pyarrow.table(batch.select(keys)).append_column(
                "row", [numpy.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)


def deduplicate_views(views: DataFrame) -> DataFrame:
    """Deduplicate by view_id. A stream keeps a record from the earliest micro-batch, and its state never expires."""
    return deduplicate_within_batches(views, ["view_id"]).dropDuplicates(["view_id"])
