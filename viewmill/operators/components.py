"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.scratch import materialize_with_metrics


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return (
        edges.filter(F.col("a") != F.col("b")).select(F.inline(directions)).distinct()
    )


def _min_neighbor_hashes(edges: DataFrame, seed: int) -> DataFrame:
    """Return the minimum hash over each node and its neighbors. Hashes of distinct longs never collide."""
    min_hash = F.least(*(F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")))
    return edges.groupBy(F.col("a").alias("node")).agg(F.min(min_hash).alias("leader"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the id of its connected ``component``.

    ``edges`` has integer columns a and b. Each iteration contracts every node into a neighbor chosen by hash,
    which removes a constant fraction of the nodes even from a long chain, so the number of iterations is
    logarithmic. High-degree nodes are reduced by partial aggregation, so no single task collects all their edges.
    """
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long"))
    contractions = []
    while True:
        edges, metrics = materialize_with_metrics(
            _symmetrize_edges(edges), edges=F.count("*")
        )
        if contractions and not metrics["edges"]:
            break
        leaders = _min_neighbor_hashes(edges, seed=len(contractions))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            edges = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)

    # Propagate labels back from the smallest graph. A leader absent from the next iteration identifies a component.
    labels = None
    for iteration, leaders in reversed(list(enumerate(contractions))):
        component_id = F.struct(F.lit(iteration).alias("pass"), "leader")
        if labels is not None:
            leaders = leaders.join(
                labels.withColumnRenamed("node", "leader"), "leader", "left"
            )
            component_id = F.coalesce("component", component_id)
        labels = leaders.select("node", component_id.alias("component"))
    return labels
