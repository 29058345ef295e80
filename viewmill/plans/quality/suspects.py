"""Detect views replayed under a new id, which deduplication by id cannot catch.

Within a campaign and banner, each view is a 2D point (start, end), and its matches lie in a square bounding box
around it. The plane is divided into grid cells of the same size, so a box overlaps up to four cells, and cells are
grouped into tiles. Each view is both a probe, which searches its box, and a candidate for other probes. Sparse
tiles, which few boxes overlap, use pairwise comparison. In dense tiles, matches are counted without generating
pairs, so even a view replayed a billion times only costs a sort.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.clock import floor_div
from viewmill.functions.measures import all_not_null
from viewmill.operators.dominance import BLOCK_ROWS, count_dominated
from viewmill.operators.joins import broadcast_if_small
from viewmill.scratch import materialize_with_metrics
from viewmill.session import shuffle_partitions_for
from viewmill.sources.tables import read_views

TOLERANCE_MICROS = 2_000_000
DENSE_TILE_THRESHOLD = 500

_CELL_MICROS = 2 * TOLERANCE_MICROS + 1
_CELLS_PER_TILE = 4
_TILE_MICROS = _CELLS_PER_TILE * _CELL_MICROS

_AXES = ("start", "end")
_MATCH_KEY = ["campaign_id", "banner_id"]
# The highest-cardinality column comes first, because sorts are fastest when it decides most comparisons.
_TILE_KEY = ["start_tile", "end_tile", *_MATCH_KEY]
_CORNER_KEY = [*_MATCH_KEY, "start_cell", "end_cell", "start_side", "end_side"]

# Shuffle size of one view row, excluding its id string.
_ROW_BYTES = 72
# A view is a probe in up to four tiles and a candidate in one.
_MAX_COPIES = 5


def _arrival_sort_key() -> Column:
    return F.struct(F.unix_micros("received_at").alias("received"), "view_id")


def _explode_to_tiles(views: DataFrame) -> DataFrame:
    """Explode each view into one row per tile that its bounding box overlaps."""
    for axis in _AXES:
        tile_bounds = (
            floor_div(F.col(axis) + shift, _TILE_MICROS)
            for shift in (-TOLERANCE_MICROS, TOLERANCE_MICROS)
        )
        views = views.withColumn(f"{axis}_tile", F.explode(F.sequence(*tile_bounds)))
    return views


def _compare_directly(
    askers: DataFrame, candidates: DataFrame, view_bytes: int
) -> DataFrame:
    """Return one row per probe in ``askers`` and earlier match in ``candidates``. Expects sparse tiles only.

    The join shuffles each view several times, so the session's shuffle partition count can be too low for it.
    The count is scaled to ``view_bytes``, which also keeps each task's build side small enough for a hash join.
    """
    build_side = candidates.select(
        *_TILE_KEY,
        *(F.col(axis).alias(f"other_{axis}") for axis in _AXES),
        _arrival_sort_key().alias("original"),
    )
    min_partitions = int(askers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = shuffle_partitions_for(_MAX_COPIES * view_bytes, min_partitions)
    askers, build_side = (
        df.repartition(num_partitions, *_TILE_KEY) for df in (askers, build_side)
    )
    pairs = askers.join(build_side.hint("shuffle_hash"), _TILE_KEY)
    within_tolerance = [
        F.abs(F.col(axis) - F.col(f"other_{axis}")) <= TOLERANCE_MICROS
        for axis in _AXES
    ]
    matched = pairs.filter(
        within_tolerance[0]
        & within_tolerance[1]
        & (F.col("original") < _arrival_sort_key())
    )
    return matched.select(
        "view_id", *_MATCH_KEY, F.lit(1).cast("long").alias("matches"), "original"
    )


def _corner_marks(views: DataFrame, is_candidate: int) -> DataFrame:
    """Return four points per view, keyed so that a candidate matches a probe if both of its keys are lower.

    On each axis, a probe's bounding box covers the top of one cell (side 0) and the bottom of the next (side 1).
    A probe gets one point in each of its four cells, and a candidate one per combination of sides in its own cell.
    """
    points = views.withColumn("is_candidate", F.lit(is_candidate).cast("long"))
    for axis in _AXES:
        side = F.col(f"{axis}_side")
        position = (
            F.col(axis)
            if is_candidate
            else F.col(axis) - TOLERANCE_MICROS + side * _CELL_MICROS
        )
        points = points.withColumn(
            f"{axis}_side", F.explode(F.lit([0, 1]))
        ).withColumns(
            {
                f"{axis}_cell": floor_div(position, _CELL_MICROS),
                f"{axis}_tile": floor_div(position, _TILE_MICROS),
                f"{axis}_key": (2 * F.pmod(position, _CELL_MICROS) + is_candidate)
                * (2 * side - 1),
            }
        )
    return points.drop(*_AXES)


def _count_dense_tile_matches(
    views: DataFrame, dense_tiles: DataFrame, block_rows: int
) -> DataFrame:
    """Return partial ``matches`` counts that sum to each view's number of earlier matches in dense tiles."""
    points = _corner_marks(views, is_candidate=0).unionByName(
        _corner_marks(views, is_candidate=1)
    )
    points = points.join(dense_tiles, _TILE_KEY, "left_semi").withColumn(
        "arrival", _arrival_sort_key()
    )
    counts = count_dominated(
        points.withColumnsRenamed({"start_key": "x", "end_key": "y"}),
        _CORNER_KEY,
        block_rows,
    )
    match_key_columns = (f"group.{name}" for name in _MATCH_KEY)
    return counts.select(
        "arrival.view_id",
        *match_key_columns,
        "matches",
        F.col("first").alias("original"),
    )


def find_replays(
    views: DataFrame, crowd: int = DENSE_TILE_THRESHOLD, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """For each view with earlier matches, return their count and the id of the earliest.

    Views match if campaign and banner are equal and both their starts and their ends are within two
    seconds. ``crowd`` is the probe count above which a tile is treated as dense, and ``block_rows`` sets how much
    of a dense tile one task processes. Both algorithms are exact, so neither parameter affects the result.
    """
    views, view_metrics = materialize_with_metrics(
        views.filter(
            all_not_null(*_MATCH_KEY, "start_timestamp", "end_timestamp")
        ).select(
            "view_id",
            "received_at",
            *_MATCH_KEY,
            *(F.unix_micros(f"{axis}_timestamp").alias(axis) for axis in _AXES),
        ),
        bytes=F.sum(_ROW_BYTES + F.zeroifnull(F.octet_length("view_id"))),
    )
    view_bytes = view_metrics["bytes"] or 0
    candidates = views.withColumns(
        {f"{axis}_tile": floor_div(F.col(axis), _TILE_MICROS) for axis in _AXES}
    )
    probes = _explode_to_tiles(views)
    # Measure density by probes, because a cluster at the edge of one tile also probes the next, even if that is empty.
    dense_tiles, tile_metrics = materialize_with_metrics(
        probes.groupBy(*_TILE_KEY).count().filter(F.col("count") > crowd),
        tiles=F.count("*"),
    )
    if tile_metrics["tiles"]:
        dense_tiles = broadcast_if_small(dense_tiles.select(*_TILE_KEY))
        sparse = (
            df.join(dense_tiles, _TILE_KEY, "left_anti") for df in (probes, candidates)
        )
        matches = _compare_directly(*sparse, view_bytes).unionByName(
            _count_dense_tile_matches(views, dense_tiles, block_rows)
        )
    else:
        matches = _compare_directly(probes, candidates, view_bytes)
    return matches.groupBy("view_id", *_MATCH_KEY).agg(
        F.sum("matches").alias("earlier_matches"),
        F.min("original")["view_id"].alias("original_view_id"),
    )


def replayed_view_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find views replayed under a new id, which deduplication by id cannot catch."""
    return find_replays(read_views(spark, data_dir))
