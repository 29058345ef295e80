"""Parse the manually maintained campaign list, which may contain duplicate campaigns or missing networks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill import schemas
from viewmill.functions.measures import all_not_null
from viewmill.operators.joins import broadcast_if_small

# Matches one CSV field, including any quotes, and its trailing comma.
_CSV_FIELD_PATTERN = r'("(?:[^"\\]++|\\.)*+"|[^,]*+),'

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _split_csv_fields(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )


def find_column_positions(header: Column) -> Column:
    """Return each campaign column's 1-based position in the header, ignoring ASCII case, or 0 if it is missing.

    The result is null if the header lacks an id column or duplicates any of the three column names.
    """
    header_names = F.transform(
        _split_csv_fields(
            F.translate(header, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
        ),
        lambda field: F.regexp_replace(field, r'\A"(.*)"\z', "$1"),
    )
    positions = [
        F.array_position(header_names, name).cast("int")
        for name in schemas.CAMPAIGN.names
    ]
    known_names = F.filter(header_names, lambda name: name.isin(schemas.CAMPAIGN.names))
    is_valid = (
        (positions[0] > 0)
        & (positions[1] > 0)
        & (F.size(known_names) == F.size(F.array_distinct(known_names)))
    )
    return F.when(is_valid, F.array(*positions))


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop the header and any lines that are empty or contain only spaces."""
    return lines.filter((F.col("line_no") != 1) & (F.trim("line_text") != ""))


def normalize_field_order(lines: DataFrame) -> DataFrame:
    """Rewrite each data line as the three campaign fields in schema order, using the positions in ``places``."""
    fields = _split_csv_fields(F.col("line_text"))
    ordered_fields = (
        F.coalesce(F.get(fields, F.col("places")[i] - 1), F.lit("")) for i in range(3)
    )
    return (
        filter_data_lines(lines)
        .withColumn("line_text", F.concat_ws(",", *ordered_fields))
        .drop("places")
    )


def parse_campaign_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines, replacing line_text with the three typed campaign columns.

    Missing and malformed fields become null, and fields after the third are ignored.
    """
    fields = F.from_csv("line_text", schemas.CAMPAIGN.simpleString())
    return filter_data_lines(lines).select(
        *(name for name in lines.columns if name != "line_text"),
        F.inline(F.array(fields))
    )


def get_latest_file(files: DataFrame) -> DataFrame:
    """Return the lines of the most recently saved campaign file."""
    return files.filter(F.col("saved_at") == files.agg(F.max("saved_at")).scalar())


def file_sequence(files: DataFrame) -> DataFrame:
    """Return each file's saved_at, with the previous and next save times as previous_at and next_at."""
    window_spec = Window.orderBy("saved_at")
    return (
        files.select("saved_at")
        .distinct()
        .withColumn("previous_at", F.lag("saved_at").over(window_spec))
        .withColumn("next_at", F.lead("saved_at").over(window_spec))
    )


def get_last_entries_per_file(files: DataFrame) -> DataFrame:
    """Deduplicate campaigns within each saved file, keeping the entry with the highest line number."""
    return (
        parse_campaign_lines(files)
        .filter(all_not_null("campaign_id"))
        .groupBy("saved_at", "campaign_id")
        .agg(F.max(F.struct("line_no", "network_id", "campaign_name")).alias("entry"))
        .select("saved_at", "campaign_id", "entry.network_id", "entry.campaign_name")
    )


def listed_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return each distinct campaign_id with a ``listed`` flag, which an outer join leaves null for unmatched rows."""
    campaign_ids = (
        campaigns.filter(all_not_null("campaign_id")).select("campaign_id").distinct()
    )
    return campaign_ids.withColumn("listed", F.lit(True))


def campaign_networks(campaigns: DataFrame) -> DataFrame:
    """Return the lowest non-null network_id for each campaign."""
    valid_campaigns = campaigns.filter(all_not_null("campaign_id", "network_id"))
    return valid_campaigns.groupBy("campaign_id").agg(
        F.min("network_id").alias("network_id")
    )


def with_network(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add network_id to each view, dropping views whose campaign has no network."""
    return views.join(broadcast_if_small(campaign_networks(campaigns)), "campaign_id")
