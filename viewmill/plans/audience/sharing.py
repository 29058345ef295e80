"""Banner overlap between campaigns. Placeholder banner IDs never count as shared."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.measures import all_not_null, has_valid_banner_id
from viewmill.operators.components import connected_components
from viewmill.scratch import materialize
from viewmill.sources.tables import read_view_log

CAMPAIGNS_PER_SLICE = 256


def _distinct_campaign_banners(view_log: DataFrame) -> DataFrame:
    """Return distinct (campaign_id, banner_id) pairs, with placeholder banner IDs replaced by null."""
    campaign_banners = view_log.filter(all_not_null("campaign_id")).select(
        "campaign_id",
        F.when(has_valid_banner_id(), F.col("banner_id")).alias("banner_id"),
    )
    return materialize(campaign_banners.distinct())


def measure_overlap(
    view_log: DataFrame, slice_size: int = CAMPAIGNS_PER_SLICE
) -> DataFrame:
    """Compute the shared banner count and Jaccard similarity for each pair of campaigns with a banner in common.

    Banners used by only one campaign are filtered out first. The rest are packed into bitmasks, so the
    self-join matches a campaign pair once per 64 banner IDs rather than once per banner or view. ID ranges
    used by many campaigns are salted by campaign (``slice``) to spread the skewed join keys across tasks.
    """
    campaign_banners = _distinct_campaign_banners(view_log).filter(
        all_not_null("banner_id")
    )
    shared_banners = (
        campaign_banners.groupBy("banner_id").count().filter(F.col("count") > 1)
    )
    banner_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("banner_id").bitwiseAND(63)
    )
    masks = materialize(
        campaign_banners.join(shared_banners, "banner_id", "left_semi")
        .groupBy("campaign_id", F.shiftright("banner_id", 6).alias("word"))
        .agg(F.bit_or(banner_bit).alias("mask"))
    )
    masks = masks.join(
        masks.groupBy("word").agg(F.ceil(F.count("*") / slice_size).alias("slices")),
        "word",
    )

    def build_join_side(suffix: str, salt) -> DataFrame:
        renamed = masks.withColumnsRenamed(
            {"campaign_id": f"campaign_{suffix}", "mask": f"mask_{suffix}"}
        )
        # The join's output is far larger than its input, so don't let the input size set the partition count.
        num_partitions = view_log.sparkSession.sparkContext.defaultParallelism
        return (
            renamed.withColumn("slice", salt)
            .drop("slices")
            .repartition(num_partitions, "word", "slice")
        )

    left = build_join_side("a", F.pmod(F.xxhash64("campaign_a"), F.col("slices")))
    right = build_join_side("b", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    shared_mask = F.col("mask_a").bitwiseAND(F.col("mask_b"))
    overlaps = (
        left.join(right, ["word", "slice"])
        .filter((F.col("campaign_a") < F.col("campaign_b")) & (shared_mask != 0))
        .groupBy("campaign_a", "campaign_b")
        .agg(F.sum(F.bit_count(shared_mask)).alias("shared_banners"))
    )
    banner_counts = campaign_banners.groupBy("campaign_id").count()
    for suffix in ("a", "b"):
        overlaps = overlaps.join(
            banner_counts.toDF(f"campaign_{suffix}", f"banners_{suffix}"),
            f"campaign_{suffix}",
        )
    similarity = F.col("shared_banners") / (
        F.col("banners_a") + F.col("banners_b") - F.col("shared_banners")
    )
    return overlaps.select(
        "campaign_a",
        "campaign_b",
        "shared_banners",
        "banners_a",
        "banners_b",
        similarity.alias("similarity"),
    )


def campaign_banner_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of campaigns that share banners and measure their overlap."""
    return measure_overlap(read_view_log(spark, data_dir))


def find_campaign_families(view_log: DataFrame) -> DataFrame:
    """Group campaigns into families: connected components over shared banners, identified by lowest campaign_id.

    Each campaign that uses a banner is linked to its ``owner`` (the lowest campaign_id), avoiding all-pairs edges.
    """
    pairs = _distinct_campaign_banners(view_log)
    owners = (
        pairs.filter(all_not_null("banner_id"))
        .groupBy("banner_id")
        .agg(F.min("campaign_id").alias("owner"))
    )
    # Count each banner only for its owner, so that it is counted once per family.
    edges = materialize(
        pairs.join(owners, "banner_id", "left")
        .groupBy("campaign_id", "owner")
        .agg(F.count_if(F.col("campaign_id") == F.col("owner")).alias("owned"))
    )
    components = connected_components(
        edges.select(F.col("campaign_id").alias("a"), F.col("owner").alias("b"))
    )
    members = (
        edges.groupBy("campaign_id")
        .agg(F.sum("owned").alias("owned"))
        .join(components, F.col("campaign_id") == F.col("node"), "left")
        .withColumn(
            "family",
            F.struct(
                "component",
                F.when(F.isnull("component"), F.col("campaign_id")).alias("loner"),
            ),
        )
    )
    members = materialize(members.select("campaign_id", "owned", "family"))
    families = members.groupBy("family").agg(
        F.min("campaign_id").alias("family_id"),
        F.count("*").alias("family_campaigns"),
        F.sum("owned").alias("family_banners"),
    )
    return members.join(families, "family").select(
        "campaign_id", "family_id", "family_campaigns", "family_banners"
    )


def campaign_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns that are directly or transitively connected by shared banners."""
    return find_campaign_families(read_view_log(spark, data_dir))
