"""PageRank over an item co-occurrence graph, without materializing item pairs.

Scores propagate from items to their groups and back, so each iteration is linear in the number of memberships.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialweave.operators.ordering import ordered_list
from trialweave.operators.partitioning import n_cores
from trialweave.operators.skew import SkewedTable, skew_join
from trialweave.workspace import materialize, materialize_all

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of memberships per block.
BLOCK_LINKS = 500_000

# Maximum group size that a single task may aggregate.
WHOLE_GROUP_ITEMS = BLOCK_LINKS

# Iterations per checkpoint. Iterations between checkpoints reuse the same membership shuffles.
_CHECKPOINT_INTERVAL = 5

# A block's values are sorted by peer block, then by node. ``cuts`` holds the split offsets between ``peers``.
_ROUTES_SCHEMA = "block long, peers array<long>, cuts array<long>"
_GROUP_BLOCK_SCHEMA = (
    f"{_ROUTES_SCHEMA}, value_of_link array<int>, group_of_link array<int>"
)
_NODE_BLOCK_SCHEMA = f"{_ROUTES_SCHEMA}, node_of_value array<int>, weights array<long>, nodes array<long>"
_MESSAGE_SCHEMA = "block long, sender long, values array<double>"

_Block = dict[str, np.ndarray]


def pagerank(
    members: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``score`` of each ``item`` in ``Cooccurrence.members``, weighting edges by shared group count."""
    item_stats = members.groupBy("item").agg(
        F.sum(F.col("size") - 1).alias("weight"),
        F.count("*").alias("n_groups"),
        F.max("size").alias("largest"),
    )
    # Iterations join on numeric node IDs. Materialize them immediately so a task retry cannot reassign them.
    items = materialize(item_stats.withColumn("node", F.monotonically_increasing_id()))
    links = materialize(
        skew_join(members, items, "item").select("node", "group", "weight")
    )

    graph_stats = items.agg(F.count("*"), F.sum("n_groups"), F.max("largest")).first()
    n_items, n_links, max_group_size = (stat or 1 for stat in graph_stats)
    if max_group_size <= WHOLE_GROUP_ITEMS:
        scores = _pagerank_with_blocks(links, n_links, n_items, n_iterations, damping)
    else:
        scores = _pagerank_with_joins(links, items, n_items, n_iterations, damping)
    return items.join(scores, "node").select("item", "score")


def _pagerank_with_blocks(
    links: DataFrame, n_links: int, n_items: int, n_iterations: int, damping: float
) -> DataFrame:
    """Run block-partitioned PageRank. Supports any number of items, provided each group fits in a block.

    Groups and nodes are each hash-partitioned into blocks. Both sides know which nodes they share, so an iteration
    shuffles arrays without node IDs: one value each way per (node, group block) pair, regardless of how many of
    that block's groups contain the node.
    """
    n_blocks = max(n_cores(links.sparkSession), math.ceil(n_links / BLOCK_LINKS))

    def assign_blocks(block_key: str, peer_key: str) -> DataFrame:
        block, peer = (
            F.pmod(F.xxhash64(name), F.lit(n_blocks)) for name in (block_key, peer_key)
        )
        return links.withColumns({"block": block, "peer": peer})

    def build_blocks(
        df: DataFrame, build_fn: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            df.repartition(n_blocks, "block")
            .groupBy("block")
            .applyInArrow(build_fn, schema)
        )

    def join_messages(messages: DataFrame, blocks: DataFrame) -> DataFrame:
        values = F.flatten(ordered_list(F.col("values"), ["sender"])).alias("values")
        return messages.groupBy("block").agg(values).join(blocks.hint("merge"), "block")

    group_blocks, node_blocks = materialize_all(
        build_blocks(
            assign_blocks("group", "node").drop("weight"),
            _build_group_block,
            _GROUP_BLOCK_SCHEMA,
        ),
        build_blocks(
            assign_blocks("node", "group").drop("group").distinct(),
            _build_node_block,
            _NODE_BLOCK_SCHEMA,
        ),
    )
    score = partial(_compute_scores, n_items, damping)
    node_state = node_blocks
    for iteration in range(1, n_iterations + 1):
        contributions = node_state.drop("nodes").mapInArrow(
            partial(_send_messages, partial(_compute_contributions, score)),
            _MESSAGE_SCHEMA,
        )
        neighbour_sums = join_messages(contributions, group_blocks).mapInArrow(
            partial(_send_messages, _sum_neighbour_contributions), _MESSAGE_SCHEMA
        )
        node_state = join_messages(
            (
                neighbour_sums
                if iteration % _CHECKPOINT_INTERVAL
                else materialize(neighbour_sums)
            ),
            node_blocks,
        )
    return node_state.mapInArrow(
        partial(_emit_scores, score), "node long, score double"
    ).hint("merge")


def _pagerank_with_joins(
    links: DataFrame, items: DataFrame, n_items: int, n_iterations: int, damping: float
) -> DataFrame:
    """Run join-based PageRank for groups of any size. A synthetic group per item cancels its self-contribution."""
    synthetic_links = items.select(
        "node", F.bitwise_not("node"), "weight", -F.col("n_groups")
    )
    links = links.withColumn("gain", F.lit(1)).union(synthetic_links)
    links_by_node = SkewedTable(links.drop("gain"), "node")
    links_by_group = SkewedTable(links.drop("weight"), "group")

    score = (
        (1 - damping) / n_items + damping * F.sum(F.col("gain") * F.col("pooled"))
    ).alias("score")
    scores = items.select("node", F.lit(1 / n_items).alias("score"))
    for iteration in range(1, n_iterations + 1):
        group_sums = (
            links_by_node.join(scores)
            .groupBy("group")
            .agg(F.sum(F.col("score") / F.col("weight")).alias("pooled"))
        )
        scores = links_by_group.join(group_sums).groupBy("node").agg(score)
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores


def _build_group_block(links: pa.Table) -> pa.Table:
    links = links.sort_by([("peer", "ascending"), ("node", "ascending")])
    is_first = np.diff(links["node"].to_numpy(), prepend=-1) != 0
    _, group_indices = np.unique(links["group"].to_numpy(), return_inverse=True)
    value_indices = np.cumsum(is_first, dtype=np.int32) - 1
    return _build_block_row(
        links.filter(is_first),
        value_of_link=value_indices,
        group_of_link=group_indices.astype(np.int32),
    )


def _build_node_block(routes: pa.Table) -> pa.Table:
    routes = routes.sort_by([("peer", "ascending"), ("node", "ascending")])
    nodes, first_indices, node_indices = np.unique(
        routes["node"].to_numpy(), return_index=True, return_inverse=True
    )
    weights = routes["weight"].to_numpy()[first_indices]
    return _build_block_row(
        routes,
        node_of_value=node_indices.astype(np.int32),
        weights=weights,
        nodes=nodes,
    )


def _build_block_row(routes: pa.Table, **arrays: np.ndarray) -> pa.Table:
    peers, starts = np.unique(routes["peer"].to_numpy(), return_index=True)
    row = {
        "block": routes["block"][0].as_py(),
        "peers": peers,
        "cuts": starts[1:],
        **arrays,
    }
    return pa.table({name: [value] for name, value in row.items()})


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, _Block]]:
    for batch in batches:
        array_cols = [name for name in batch.schema.names if name != "block"]
        for row, block_id in enumerate(batch["block"].to_pylist()):
            yield block_id, {
                name: batch[name][row].values.to_numpy() for name in array_cols
            }


def _send_messages(
    compute: Callable[[_Block], np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, block in _iter_blocks(batches):
        values = np.split(compute(block), block["cuts"])
        yield pa.record_batch(
            {
                "block": block["peers"],
                "sender": [block_id] * len(values),
                "values": values,
            }
        )


def _compute_scores(n_items: int, damping: float, block: _Block) -> np.ndarray:
    """Compute the scores of a block's nodes. Scores are uniform until the block has received ``values``."""
    if "values" not in block:
        return np.full(len(block["weights"]), 1 / n_items)
    return (1 - damping) / n_items + damping * np.bincount(
        block["node_of_value"], block["values"]
    )


def _compute_contributions(
    score: Callable[[_Block], np.ndarray], block: _Block
) -> np.ndarray:
    return (score(block) / block["weights"])[block["node_of_value"]]


def _sum_neighbour_contributions(block: _Block) -> np.ndarray:
    """Sum the contributions each node receives from the other members of its groups in this block."""
    value_indices = block["value_of_link"]
    group_indices = block["group_of_link"]
    contributions = block["values"][value_indices]
    return np.bincount(
        value_indices,
        np.bincount(group_indices, contributions)[group_indices] - contributions,
    )


def _emit_scores(
    score: Callable[[_Block], np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, block in _iter_blocks(batches):
        yield pa.record_batch({"node": block["nodes"], "score": score(block)})
