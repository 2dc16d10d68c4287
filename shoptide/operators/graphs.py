"""Connected components and PageRank over edge tables, resilient to high-degree nodes and executor loss."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shoptide.operators.skew import Salting, salted_lookup_join
from shoptide.session import cached, truncate_lineage


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has the columns ``node`` and ``other``. Large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) alternate until each component is a star.
    The edge count never grows, and even a long chain converges in a logarithmic number of steps.
    """
    directed_edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    directed_edges = _materialize_distinct_edges(directed_edges)
    while True:
        symmetric_edges = directed_edges.union(directed_edges.select("other", "node"))
        node_stats = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("least"), F.count("*").alias("degree")
        )
        if node_stats.filter(
            (F.col("least") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return directed_edges.withColumnRenamed("other", "root")

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        reversed_edges = salted_lookup_join(
            directed_edges.toDF("other", "node"), node_stats, ["node"]
        )
        directed_edges = _materialize_distinct_edges(
            reversed_edges.select("other", F.least("node", "least"))
        )

        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        edges_with_min = salted_lookup_join(
            directed_edges,
            directed_edges.groupBy("node").agg(F.min("other").alias("least")),
            ["node"],
        )
        source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
            F.col("other")
        )
        directed_edges = _materialize_distinct_edges(
            edges_with_min.select(source_node, "least")
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank ``score`` to each ``node`` after a fixed number of iterations from uniform scores summing to 1.

    ``edges`` has one row per ``node`` and ``target`` with a positive ``weight``. Each node distributes a
    ``damping`` fraction of its score in proportion to the weights; the remainder is spread evenly over all nodes.
    """
    num_nodes = max(nodes.count(), 1)
    edges = truncate_lineage(edges)
    salting = Salting(edges, ["node"])
    join_keys = ["node", salting.column]
    out_weights = salting.replicate(
        edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    damped_weight = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    links = truncate_lineage(
        salting.scatter(edges)
        .join(out_weights, join_keys)
        .select(*join_keys, "target", damped_weight)
    )

    # A score is the sum of the incoming contributions plus `base_score`, which is the same for all nodes.
    contributions, base_score = (
        nodes.select("node", F.lit(0.0).alias("received")),
        1 / num_nodes,
    )

    def compute_score() -> Column:
        return F.coalesce("received", F.lit(0.0)) + base_score

    # Cache the links partitioned and sorted by source, so each iteration only shuffles the scores.
    with cached(
        links.repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as links:
        for _ in range(iterations):
            scored_links = links.join(
                salting.replicate(contributions), join_keys, "left"
            )
            new_contributions = (
                scored_links.groupBy("target")
                .agg(F.sum(compute_score() * F.col("share")))
                .toDF("node", "received")
            )
            observation = Observation()
            contributions = truncate_lineage(
                new_contributions.observe(observation, F.sum("received").alias("total"))
            )
            base_score = (1 - (observation.get["total"] or 0.0)) / num_nodes
    return nodes.join(contributions, "node", "left").select(
        *nodes.columns, compute_score().alias("score")
    )


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    return truncate_lineage(
        edges.toDF("node", "other").filter(F.col("node") != F.col("other")).distinct()
    )
