"""Co-locate linked documents in equal-sized shards using balanced label propagation (Ugander and Backstrom, 2013).

Documents start in random shards of equal size. In each iteration, every linked document proposes a move to the shard
with the most of its neighbours, and quotas limit the moves: two shards can always swap equal numbers of documents, and
any further moves need spare capacity in the target. Unlinked documents can go anywhere, so they are left out of the
propagation and fill the remaining capacity at the end. Implemented entirely with the DataFrame API.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shoptide.llm.prefix_sums import PrefixSums, with_group_index
from shoptide.operators.skew import Salting, salted_lookup_join
from shoptide.session import truncate_lineage

# Bounds the quota table, which has one entry per pair of shards. A shard may be written as any number of files.
MAX_SHARDS = 1024


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    linked_by: Sequence[str] = ("text",),
    links: DataFrame | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Assign each row a ``shard``, from 0 to ``num_shards - 1``, and a contiguous zero-based ``slot`` within it.

    Shard row counts differ by at most one, even if that splits a large group. Slots are assigned in shuffled order.
    Rows are linked if they share a value in one of the ``linked_by`` columns, or if ``links`` lists their ids as
    ``doc_id`` and ``other_id``. Null values and unknown ids create no links; empty strings match like any other value.

    Duplicate rows and rows with a null id each get their own slot, and a link to a duplicated id resolves to one of
    its rows. Ties are broken by hash, so the result doesn't depend on partitioning. Empty input returns no rows.
    Texts of any length are compared by digest. Other columns are preserved, except ones named ``shard`` or ``slot``.

    Full rows are materialized once and shuffled once; pass only ids and link columns to get just the assignment.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"there must be from 1 to {MAX_SHARDS} shards")
    keys = F.array(
        *[F.unhex(F.md5(F.col(name).cast("string"))) for name in linked_by]
    ).cast("array<binary>")
    materialized = truncate_lineage(
        docs.select(
            F.monotonically_increasing_id().alias("serial"),
            keys.alias("keys"),
            F.struct("*").alias("row"),
        )
    )
    hashed = materialized.select(
        "serial", "keys", "row.doc_id", F.xxhash64("row.doc_id", "keys").alias("draw")
    )
    nodes = with_group_index(
        hashed, [], "node", ties=["doc_id", "keys"], serial="serial"
    )
    stats = Observation()
    nodes = truncate_lineage(nodes.observe(stats, (F.max("node") + 1).alias("total")))

    edges = _build_edges_by_key(nodes)
    if links is not None:
        edges = edges.union(_build_edges_by_id(nodes, links))
    capacity = [
        len(range(shard, stats.get["total"] or 0, num_shards))
        for shard in range(num_shards)
    ]
    labels, free_slots = _propagate_labels(edges, capacity, iterations)

    assignments = _fill_shards(
        nodes.select("serial", "node").join(labels, "node", "left"),
        capacity,
        free_slots,
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return (
        materialized.join(assignments, "serial")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of ``shard_documents`` to a new directory, as Parquet files ``shard=S/part=P`` in slot order."""
    partitioned = sharded.withColumn(
        "part", F.floor(F.col("slot") / rows_per_file)
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def _build_edges_by_key(nodes: DataFrame) -> DataFrame:
    """Connect nodes that share a key to the lowest-numbered one, using one edge per node rather than all pairs."""
    members = nodes.select("node", F.posexplode("keys").alias("kind", "key")).filter(
        "key IS NOT NULL"
    )
    groups = members.groupBy("kind", "key").agg(
        F.min("node").alias("other"), F.count("*").alias("members")
    )
    return (
        Salting(members, ["kind", "key"])
        .join(members, groups.filter("members > 1"), "inner")
        .select("node", "other")
    )


def _build_edges_by_id(nodes: DataFrame, links: DataFrame) -> DataFrame:
    node_lookup = nodes.groupBy("doc_id").agg(F.min("node").alias("node"))
    edges = truncate_lineage(
        salted_lookup_join(
            links.select("doc_id", "other_id").distinct(), node_lookup, ["doc_id"]
        )
    )
    return salted_lookup_join(
        edges, node_lookup.toDF("other_id", "other"), ["other_id"]
    ).select("node", "other")


def _propagate_labels(
    links: DataFrame, capacity: list[int], iterations: int
) -> tuple[DataFrame, list[int]]:
    """Return the shard assignment of linked nodes with the smallest edge cut seen, and each shard's free slot count.

    Stops early when the quotas allow no moves, or when the edge cut doesn't improve for two consecutive iterations.
    """
    # Add a self-loop to each node so that a single join returns both its own shard and its neighbours' shards.
    endpoints = links.filter("node != other").select(
        F.array("node", "other").alias("ends")
    )
    edges = endpoints.withColumn("node", F.explode("ends")).select(
        "node", F.explode("ends").alias("other")
    )
    edges = truncate_lineage(edges.distinct())
    salting = Salting(edges, ["other"])
    labels = edges.filter("node = other").select(
        "node", (F.col("node") % len(capacity)).cast("int").alias("shard")
    )

    best = None
    best_cut_size = math.inf
    stalled_iterations = 0
    direction = 1
    for iteration in range(iterations + 1):
        moves = truncate_lineage(
            _propose_moves(salting.join(edges, labels.toDF("other", "shard"), "inner"))
        )
        flows = moves.groupBy("shard", "target", "direction").agg(
            F.count("*"), F.sum("cut")
        )
        free_slots, cut_size, demand = (
            list(capacity),
            0,
            {-1: Counter(), 0: Counter(), 1: Counter()},
        )
        for shard, target, move_direction, num_nodes, flow_cut_size in flows.collect():
            free_slots[shard] -= num_nodes
            demand[move_direction][shard, target], cut_size = (
                num_nodes,
                cut_size + flow_cut_size,
            )
        stalled_iterations += 1
        if cut_size < best_cut_size:
            best = (moves.select("node", "shard"), free_slots)
            best_cut_size = cut_size
            stalled_iterations = 0

        # Alternate directions, since two neighbours moving towards each other at once would just swap shards.
        quotas = {
            move_direction: _compute_move_quotas(demand[move_direction], free_slots)
            for move_direction in (-1, 1)
        }
        direction = -direction if quotas[-direction] else direction
        if iteration == iterations or stalled_iterations == 2 or not quotas[direction]:
            break
        labels = _apply_moves(
            moves,
            direction,
            demand[direction],
            quotas[direction],
            len(capacity),
            iteration,
        )
    return best


def _propose_moves(neighbours: DataFrame) -> DataFrame:
    """Return each node's ``shard``, ``cut`` edge count and the ``target`` shard with the best ``gain`` in local edges.

    ``direction`` is -1 if the node's first neighbour in the target has a lower id, 1 if higher, and 0 for no move.
    """
    neighbour = F.nullif("other", "node")
    votes = neighbours.groupBy("node", "shard").agg(
        F.count(neighbour).alias("votes"),
        F.min(neighbour).alias("anchor"),
        F.bool_or(neighbour.isNull()).alias("home"),
    )
    best_shards = votes.groupBy("node").agg(
        F.max(F.when(F.col("home"), F.col("shard"))).alias("shard"),
        F.max(F.when(F.col("home"), F.col("votes"))).alias("kept"),
        F.sum("votes").alias("degree"),
        F.max(F.struct("votes", (-F.col("anchor")).alias("earliness"), "shard")).alias(
            "best"
        ),
    )
    return best_shards.selectExpr(
        "node",
        "shard",
        "degree - kept AS cut",
        "best.votes - kept AS gain",
        "if(best.votes > kept, best.shard, shard) AS target",
        "if(best.votes > kept, if(-best.earliness < node, -1, 1), 0) AS direction",
    )


def _compute_move_quotas(demand: Counter, free_slots: list[int]) -> Counter:
    """Compute how many nodes may move from each shard to each target without exceeding any shard's capacity."""
    quotas = Counter(
        {
            (shard, target): min(n, demand[target, shard])
            for (shard, target), n in demand.items()
        }
    )
    free_slots = list(free_slots)
    # Outgoing moves free up capacity, which the second pass allocates.
    for shard, target in sorted(demand) * 2:
        extra_moves = min(
            demand[shard, target] - quotas[shard, target], free_slots[target]
        )
        quotas[shard, target] += extra_moves
        free_slots[target] -= extra_moves
        free_slots[shard] += extra_moves
    return +quotas


def _apply_moves(
    moves: DataFrame,
    direction: int,
    demand: Counter,
    quotas: Counter,
    num_shards: int,
    seed: int,
) -> DataFrame:
    """Return each node's next shard. When demand exceeds a quota, the moves with the highest gain take priority."""

    def lookup_by_pair(counts: Counter) -> Column:
        flat_counts = [
            counts[shard, target]
            for shard in range(num_shards)
            for target in range(num_shards)
        ]
        return F.get(
            _numbers(flat_counts), F.col("shard") * num_shards + F.col("target")
        )

    oversubscribed = Counter(
        {pair: quota for pair, quota in quotas.items() if quota < demand[pair]}
    )
    can_move = (F.col("direction") == direction) & (lookup_by_pair(quotas) > 0)
    needs_ranking = can_move & (lookup_by_pair(oversubscribed) > 0)
    df = moves.filter(~needs_ranking).withColumn("goes", can_move)
    if oversubscribed:
        sort_keys = {"loss": -F.col("gain"), "draw": F.xxhash64("node", F.lit(seed))}
        candidates = moves.filter(needs_ranking).withColumns(sort_keys)
        ranked = PrefixSums(
            candidates, ["shard", "target"], F.lit(1), lead=["loss"]
        ).rows("ahead")
        df = df.union(
            ranked.withColumn(
                "goes", F.col("ahead") < lookup_by_pair(oversubscribed)
            ).select(*df.columns)
        )
    return df.selectExpr("node", "if(goes, target, shard) AS shard")


def _fill_shards(
    nodes: DataFrame, capacity: list[int], free_slots: list[int]
) -> DataFrame:
    """Fill each shard's remaining capacity with unassigned nodes, then assign every node a slot."""
    keyed = truncate_lineage(
        nodes.withColumns(
            {"line": F.coalesce("shard", F.lit(-1)), "draw": F.xxhash64("node")}
        )
    )
    df = with_group_index(keyed, ["line"], "place").withColumn("filled", F.lit(0))
    offsets = _numbers([0, *accumulate(free_slots[:-1])])
    for bit in reversed(range(len(free_slots).bit_length())):
        candidate_shard = F.col("filled") + (1 << bit)
        offset_reached = F.get(offsets, candidate_shard) <= F.col("place")
        df = df.withColumn(
            "filled", F.when(offset_reached, candidate_shard).otherwise(F.col("filled"))
        )
    df = df.withColumn("shard", F.coalesce("shard", "filled"))

    # Index linked nodes up from 0 and unlinked nodes down from -1, then permute with a stride coprime to the shard size.
    index = F.when(
        F.col("line") < 0, F.get(offsets, "shard") - F.col("place") - 1
    ).otherwise(F.col("place"))
    strides = [
        next(step for step in count(int(0.618 * size)) if math.gcd(step, size) == 1)
        for size in capacity
    ]
    slot = F.pmod(
        index.cast("decimal(19)") * F.get(_numbers(strides), "shard"),
        F.get(_numbers(capacity), "shard"),
    )
    return df.select("serial", "shard", slot.cast("long").alias("slot"))


def _numbers(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")
