"""Recover views from malformed messages that can still be parsed unambiguously."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.measures import is_countable
from viewmill.functions.payload import parse_json_objects, parse_view, decode_payload
from viewmill.operators.codec import decode_messages
from viewmill.operators.dedup import TOPIC_ORDER, keep_first, filter_new_views
from viewmill.operators.report import build_campaign_report
from viewmill.scratch import output_folder
from viewmill.sinks.tables import write_snapshot
from viewmill.sources.tables import (
    LOOSE_MESSAGES,
    read_current_campaigns,
    read_messages,
)


def _extract_field(name: str) -> Column:
    """Return the string value of the first field that matches ``name`` case-insensitively."""
    return F.get(
        F.filter(F.map_entries("fields"), lambda field: F.lower(field["key"]) == name),
        0,
    )["value"]


def _parse_integer(text: Column) -> Column:
    return F.when(
        text.rlike(r"\A-?[0-9]{1,10}(\.0+)?\z"),
        F.substring_index(text, ".", 1).try_cast("long"),
    )


def _parse_timestamp(text: Column) -> Column:
    parsed_timestamp = parse_view(F.to_json(F.struct(text.alias("end_timestamp"))))[
        "end_timestamp"
    ]
    return F.coalesce(F.timestamp_seconds(_parse_integer(text)), parsed_timestamp)


def recover_malformed_messages(
    messages: DataFrame, keep: Sequence[str] = ("msg_partition", "msg_offset")
) -> DataFrame:
    """Leniently parse countable views from messages in which strict parsing finds none.

    Accepts field names in any case, single-quoted strings, and integers that are quoted or end in ``.0``. A message
    may be an array, with ``element_no`` as the 1-based index; invalid elements don't affect the others.
    Missing values are never imputed.
    """
    records = decode_messages(
        messages, [*keep, "msg_value"], skip=["start_timestamp", "banner_id"]
    )
    json_objects = F.posexplode(
        parse_json_objects(decode_payload(F.col("msg_value")))
    ).alias("index", "fields")
    view = F.struct(
        _extract_field("view_id").alias("view_id"),
        *(
            _parse_timestamp(_extract_field(name)).alias(name)
            for name in ("start_timestamp", "end_timestamp")
        ),
        *(
            _parse_integer(_extract_field(name)).try_cast("int").alias(name)
            for name in ("banner_id", "campaign_id")
        ),
    )
    return (
        records.filter(~is_countable())
        .select(*keep, json_objects)
        .select(
            *keep, (F.col("index") + 1).alias("element_no"), F.inline(F.array(view))
        )
        .filter(is_countable())
    )


def salvage_rejected_messages(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Write the views that can be recovered from messages that the report rejects.

    The ``loose_messages`` table, if it exists, is read along with the recorded messages. Views are not deduplicated.
    """
    messages = read_messages(spark, data_dir, also=[LOOSE_MESSAGES])
    return write_snapshot(
        recover_malformed_messages(messages),
        output_folder(spark, table_dir, "salvaged"),
    )


def recovered_views(messages: DataFrame) -> DataFrame:
    """Return the first recovered record of each view that has no valid message, whether earlier or later."""
    deduplicated = keep_first(
        recover_malformed_messages(messages, TOPIC_ORDER),
        "view_id",
        [*TOPIC_ORDER, "element_no"],
    )
    valid_views = decode_messages(
        messages, [], skip=["start_timestamp", "banner_id"]
    ).filter(is_countable())
    return filter_new_views(deduplicated, valid_views)


def report_salvaged_views(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Write a supplementary report, per campaign and minute, of the views found only by lenient parsing.

    Resending them would not work: the live report would drop them as late, or as duplicates of the malformed
    messages. Each view counts once, and none is also in ``report_from_landed_views`` for the same messages.
    """
    views = recovered_views(read_messages(spark, data_dir, also=[LOOSE_MESSAGES]))
    report = build_campaign_report(views, read_current_campaigns(spark, data_dir))
    return write_snapshot(
        report, output_folder(spark, table_dir, "supplement"), compression="gzip"
    )
