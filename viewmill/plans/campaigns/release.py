"""Validate manually edited campaign files before releasing them to the report."""

import logging
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill import schemas
from viewmill.functions.measures import all_not_null
from viewmill.operators.campaign_list import (
    find_column_positions,
    normalize_field_order,
    parse_campaign_lines,
)
from viewmill.scratch import materialize, output_folder
from viewmill.settings import CAMPAIGN_FILE
from viewmill.sources.campaign_csv import export_campaign_files
from viewmill.sources.tables import read_campaign_files

logger = logging.getLogger(__name__)

RELEASED = "released"


def _lookup_by_file(mapping: dict, key_column: str, value_type: str) -> Column:
    """Build a lookup expression over a small mapping keyed by file save time in epoch microseconds."""
    keys = F.array(*map(F.lit, mapping)).cast("array<bigint>")
    values = F.array(*map(F.lit, mapping.values())).cast(f"array<{value_type}>")
    return F.try_element_at(F.map_from_arrays(keys, values), key_column)


def _find_first_shrunken_file(
    file_campaigns: DataFrame, campaign_counts: dict[int, int], tolerated_loss: float
) -> int | None:
    """Find the first file in ``campaign_counts`` missing over ``tolerated_loss`` of its predecessor's campaigns."""
    next_versions = dict(pairwise(sorted(campaign_counts)))
    expected = file_campaigns.select(
        _lookup_by_file(next_versions, "saved", "bigint").alias("saved"), "campaign_id"
    )
    missing_counts = dict(
        expected.join(file_campaigns, ["saved", "campaign_id"], "left_anti")
        .groupBy("saved")
        .count()
        .collect()
    )
    return next(
        (
            new
            for old, new in next_versions.items()
            if missing_counts.get(new, 0) > tolerated_loss * campaign_counts[old]
        ),
        None,
    )


def validate_files(
    headers: DataFrame, entries: DataFrame, tolerated_loss: float
) -> dict[int, str]:
    """Return each file's validation status, ordered by save time.

    All non-empty files with a valid header are compared with their predecessors in one pass. The comparison
    reruns only after a rejection, since that changes the next file's predecessor.
    """
    file_campaigns = materialize(
        entries.filter(all_not_null("campaign_id"))
        .select("saved", "campaign_id")
        .distinct()
    )
    campaign_counts = dict(file_campaigns.groupBy("saved").count().collect())
    statuses = {
        version: (
            "bad_header"
            if column_positions is None
            else RELEASED if version in campaign_counts else "empty"
        )
        for version, column_positions in headers.orderBy("saved").collect()
    }
    while (
        rejected_version := _find_first_shrunken_file(
            file_campaigns, campaign_counts, tolerated_loss
        )
    ) is not None:
        statuses[rejected_version] = "shrunk"
        del campaign_counts[rejected_version]
    return statuses


def release_campaign_files(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    tolerated_loss: float = 0.25,
) -> DataFrame:
    """Release each valid campaign file to the report and return the entries in effect after each save.

    Columns are resolved by header name. A file is rejected for a ``bad_header``, as ``empty`` if it has no
    campaigns, or as ``shrunk`` if the fraction of currently released campaigns it omits exceeds ``tolerated_loss``.
    Each release atomically replaces the campaign file in a new base folder, so readers never see a partial file.
    """
    if not 0 <= tolerated_loss <= 1:
        raise ValueError("tolerated_loss must be a share from 0 to 1")
    files = read_campaign_files(spark, data_dir).withColumn(
        "saved", F.unix_micros("saved_at")
    )
    column_positions = F.when(
        F.col("line_no") == 1, find_column_positions(F.col("line_text"))
    )
    headers = materialize(
        files.groupBy("saved").agg(F.max(column_positions).alias("places"))
    )
    lines = normalize_field_order(
        files.join(headers.filter(all_not_null("places")), "saved")
    )
    entries = parse_campaign_lines(lines)
    statuses = validate_files(headers, entries, tolerated_loss)

    effective_versions, current_version = {}, None
    for version, status in statuses.items():
        if status == RELEASED:
            current_version = version
        else:
            saved_at = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=version)
            logger.warning(
                "refused the campaign file saved at %s: %s", saved_at, status
            )
        effective_versions[version] = current_version
    status = _lookup_by_file(statuses, "saved", "string")

    base_dir = output_folder(spark, table_dir, "releases").new_subfolder("base")
    for saved_at, staged_file in export_campaign_files(
        lines.filter(status == RELEASED), base_dir / "_waiting"
    ).items():
        base_dir.replace(CAMPAIGN_FILE, staged_file)
        logger.info(
            "released the campaign file saved at %s as %s",
            saved_at,
            base_dir / CAMPAIGN_FILE,
        )

    release_log = headers.select(
        F.timestamp_micros("saved").alias("saved_at"),
        status.alias("verdict"),
        F.timestamp_micros(
            _lookup_by_file(effective_versions, "saved", "bigint")
        ).alias("released_at"),
    )
    effective_entries = release_log.join(
        entries.withColumnRenamed("saved_at", "released_at"), "released_at", "left"
    )
    return effective_entries.select(
        *release_log.columns, "line_no", *schemas.CAMPAIGN.names
    )
