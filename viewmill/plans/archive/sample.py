"""Stratified sampling of views by campaign, with sample weights."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill import schemas
from viewmill.functions.measures import all_not_null
from viewmill.scratch import materialize
from viewmill.sources.tables import read_views


def _presample_per_partition(views: DataFrame, size: int) -> DataFrame:
    """Keep the ``size`` rows with the lowest hash (``lot``) per campaign in each partition.

    Only the high 32 bits are compared, and ties are kept. ``seen`` still sums to the input row count.
    """

    def sample_partition(batches):
        import numpy
        import pyarrow

        def select_bottom_k(tables):
            table = pyarrow.concat_tables(tables)
            campaign_ids, hashes, seen = (
                table[name].to_numpy() for name in ("campaign_id", "lot", "seen")
            )
            order = numpy.argsort(
                campaign_ids.astype(numpy.int64) << 32 | (hashes >> 32) + 2**31
            )
            _, group_starts, counts = numpy.unique(
                campaign_ids[order], return_index=True, return_counts=True
            )
            high_bits = hashes[order] >> 32
            mask = high_bits <= numpy.repeat(
                high_bits[group_starts + numpy.minimum(counts, size) - 1], counts
            )
            totals = numpy.zeros_like(seen)
            totals[group_starts] = numpy.add.reduceat(seen[order], group_starts)
            return table.take(order[mask]).set_column(
                table.num_columns - 1, table.field("seen"), [totals[mask]]
            )

        buffer = []
        for batch in batches:
            buffer.append(pyarrow.table(batch))
            # Compact only once the buffer has tripled, which keeps the work linear for any number of campaigns.
            if sum(map(len, buffer)) > 3 * len(buffer[0]):
                buffer = [select_bottom_k(buffer)]
        if buffer:
            yield from select_bottom_k(buffer).to_batches()

    views = views.withColumn("seen", F.lit(1).cast("long"))
    return views.mapInArrow(sample_partition, views.schema)


def sample_per_campaign(views: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample up to ``size`` views per campaign, with weights that sum to the campaign's view count.

    Selects the views with the lowest hash of seed and view ID, so the result is independent of row order. Each
    task counts and presamples its views in one pass, so a hot campaign doesn't skew the shuffle.
    """
    if size < 1:
        raise ValueError("the sample size must be positive")
    views = views.filter(all_not_null("campaign_id"))
    hashed_views = views.select(
        *schemas.VIEW.names, F.xxhash64(F.lit(seed), "view_id").alias("lot")
    )
    candidates = materialize(_presample_per_partition(hashed_views, size))
    rank_window = Window.partitionBy("campaign_id").orderBy("lot", "view_id")
    sampled = candidates.withColumn("draw", F.row_number().over(rank_window)).filter(
        F.col("draw") <= size
    )
    weight = F.sum("seen") / F.least(F.sum("seen"), F.lit(size))
    weights = candidates.groupBy("campaign_id").agg(weight.alias("sample_weight"))
    return sampled.join(weights, "campaign_id").select(
        *schemas.VIEW.names, "sample_weight"
    )


def campaign_view_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted sample of views per campaign for audits and quick estimates."""
    return sample_per_campaign(read_views(spark, data_dir), size, seed)
