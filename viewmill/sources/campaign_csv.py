"""Read and export the campaign list as a CSV file with a header."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill import schemas
from viewmill.operators.campaign_list import (
    find_column_positions,
    normalize_field_order,
    parse_campaign_lines,
)
from viewmill.paths import SharedPath

HEADER = ",".join(schemas.CAMPAIGN.names)


def read_campaign_csv(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read the campaign list lazily, reloading the file on every evaluation, including each micro-batch.

    Columns are resolved by header name. An empty file or a missing ID column fails the query, since an
    empty list would silently drop every view. Non-integer IDs become null.
    With ``infer_types``, the file is instead read once using its own column names and inferred types; a single
    malformed ID then makes its whole column a string.
    """
    file = SharedPath(spark, path)
    header_hint = f"it needs a header such as {HEADER}"
    if not file.exists():
        raise FileNotFoundError(f"the campaign file {path} is missing")
    if file.size() == 0:
        raise ValueError(f"the campaign file {path} is empty; {header_hint}")
    if infer_types:
        return spark.read.csv(path, header=True, inferSchema=True)
    # A CSV scan fixes the file length at planning time and would truncate a longer replacement file.
    contents = spark.read.text(path, wholetext=True).select(
        F.split("value", r"\r\n|\r|\n").alias("lines")
    )
    header = F.regexp_replace(F.col("lines")[0], "\\A\N{BYTE ORDER MARK}", "")
    positions = F.coalesce(
        find_column_positions(header),
        F.raise_error(f"the campaign file {path} is unusable; {header_hint}"),
    )
    lines = contents.withColumn("places", F.explode(F.array(positions))).select(
        "places", F.posexplode("lines")
    )
    lines = lines.select(
        "places", (F.col("pos") + 1).alias("line_no"), F.col("col").alias("line_text")
    )
    return parse_campaign_lines(normalize_field_order(lines)).drop("line_no")


def disable_broadcast(campaigns: DataFrame) -> DataFrame:
    """Prevent a broadcast join, since the campaign list may be replaced by an arbitrarily large one.

    Streams join it only to a small number of closed windows, so the shuffle is cheap.
    """
    return campaigns.hint("merge")


def export_campaign_files(
    snapshots: DataFrame, folder: SharedPath
) -> dict[datetime, SharedPath]:
    """Export campaign file snapshots as CSV files and return their paths, keyed by snapshot time."""
    is_first_row = (
        F.row_number().over(Window.partitionBy("saved").orderBy("line_no")) == 1
    )
    text = (
        F.when(F.col("line_no") == 1, HEADER)
        .when(is_first_row, F.concat(F.lit(f"{HEADER}\n"), "line_text"))
        .otherwise(F.col("line_text"))
    )
    (
        snapshots.withColumn("saved", F.unix_micros("saved_at"))
        .withColumn("text", text)
        .sortWithinPartitions("saved", "line_no")
        .select("saved", "text")
        .write.partitionBy("saved")
        .text(str(folder))
    )
    exported_paths = {}
    for micros in folder.numbers("saved"):
        (filename,) = (folder / f"saved={micros}").names("part-")
        saved_at = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
        exported_paths[saved_at] = folder / f"saved={micros}/{filename}"
    return exported_paths
