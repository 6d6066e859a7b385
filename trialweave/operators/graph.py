"""Iterative graph algorithms: connected components, rule chain resolution and shortest paths.

Each iteration is materialized to shared storage, which truncates lineage and lets a job survive executor loss.
No step collects a node's neighbours in one task: high-degree nodes are handled with aggregations and skew joins.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialweave.operators.skew import SkewedTable, skew_join
from trialweave.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of rows a task processes in memory at a time.
CHUNK_ROWS = 500_000

_JUMPS_PER_PASS = 3

# If distances have not converged after this many passes, assume long chains and colocate connected nodes.
_PASSES_BEFORE_COLOCATING = 6


def connected_components(edges: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Map each non-root ``node`` of the edges ``a``-``b`` to its ``root``, the minimum node in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which roughly halve a chain's length
    per iteration. Each task also acts as a combiner by collapsing its local edges into stars.
    """
    edges = _orient_edges(edges, "a", "b").distinct()
    while True:
        edges = materialize(
            edges.mapInArrow(
                partial(_collapse_to_stars, chunk_rows), edges.schema.toNullable()
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def label_groups(nodes: DataFrame, key: str, edges: DataFrame, name: str) -> DataFrame:
    """Add each component's minimum key as ``name``, and its ``group_size``. ``nodes`` must be unique by ``key``."""
    components = connected_components(edges).select(
        F.col("node").alias(key), F.col("root").alias(name)
    )
    sizes = components.groupBy(name).agg((F.count("*") + 1).alias("group_size"))
    labelled = nodes.join(components, key, "left").withColumn(
        name, F.coalesce(name, key)
    )
    return (
        skew_join(labelled, sizes, name, "left")
        .fillna({"group_size": 1})
        .select(*nodes.columns, name, "group_size")
    )


def link_by_shared_key(memberships: DataFrame, node: str, key: str) -> DataFrame:
    """Build edges ``a``-``b`` from each node to the minimum node with the same key, avoiding all-pairs edges."""
    keyed = memberships.filter(F.col(key).isNotNull()).select(
        F.col(node).alias("a"), key
    )
    min_nodes = (
        keyed.groupBy(key)
        .agg(F.min("a").alias("b"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return skew_join(keyed, min_nodes, key).select("a", "b")


def resolve_chains(rules: DataFrame, source: str, target: str) -> DataFrame:
    """Follow ``target`` transitively from each unique ``source``, returning ``end``, ``n_steps`` and ``circular``.

    Uses pointer jumping, so the distance covered grows geometrically. If a pass resolves no chain, all
    remaining chains lead into cycles; these get a null ``end`` and ``n_steps``.
    """
    sources = rules.select(F.col(source).alias("end"), F.lit(True).alias("open"))
    first_hops = rules.select(
        source, F.col(target).alias("end"), F.lit(1).cast("long").alias("n_steps")
    )
    is_open = F.col("open")
    chains = materialize(
        skew_join(first_hops, sources, "end", "left").fillna({"open": False})
    )
    prev_n_open = None
    while (n_open := chains.filter(is_open).count()) not in (0, prev_n_open):
        advanced = chains.filter(is_open)
        for _ in range(_JUMPS_PER_PASS):
            advanced = _jump_pointers(advanced, chains, source)
        chains = materialize(advanced.unionByName(chains.filter(~is_open)))
        prev_n_open = n_open
    return chains.select(
        source,
        F.when(~is_open, F.col("end")).alias("end"),
        F.when(~is_open, F.col("n_steps").cast("int")).alias("n_steps"),
        is_open.alias("circular"),
    )


def find_nearest_sources(nodes: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return each reachable ``node`` with its ``nearest`` source (lowest on ties) and the distance in ``hops``.

    ``nodes`` has a numeric ``node``, ``is_source`` and an array ``keys``; nodes that share a key are
    neighbours. Distances are tracked per key, so neighbour pairs are never generated. Each pass propagates them
    at least one hop, and further where a task can do so locally. If convergence is slow, each connected
    component of unsettled nodes is colocated in one task, which traverses a chain of any length in one pass.
    """
    nodes = materialize(
        nodes.select("node", "is_source", F.array_distinct("keys").alias("keys"))
    )
    links = nodes.select(
        "node",
        "is_source",
        F.size("keys").alias("n_keys"),
        F.explode("keys").alias("key"),
    )
    nearest = F.min(F.struct("hops", "nearest"))
    distances = (
        links.filter("is_source")
        .groupBy("key")
        .agg(F.lit(0).alias("hops"), F.min("node").alias("nearest"))
    )
    multi_key_links = SkewedTable(
        links.filter(~F.col("is_source") & (F.col("n_keys") > 1)).select("node", "key"),
        "key",
    )
    regions = None
    for n_passes in count():
        unsettled = _unsettled(multi_key_links.join(distances, "left"), n_passes)
        if n_passes and n_passes % _PASSES_BEFORE_COLOCATING == 0:
            regions = _assign_regions(materialize(unsettled), chunk_rows)
        if regions is None:
            partitioned = unsettled.hint("rebalance")
        else:
            partitioned = (
                unsettled.join(regions, "node")
                .repartition("region")
                .sortWithinPartitions("region")
                .drop("region")
            )
        updates = partitioned.mapInArrow(
            partial(_relax_distances, chunk_rows), distances.schema.toNullable()
        )
        merged = distances.withColumn("improved", F.lit(False)).unionByName(
            updates.withColumn("improved", F.lit(True))
        )
        best = materialize(
            merged.groupBy("key").agg(
                nearest.alias("best"), F.bool_or("improved").alias("improved")
            )
        )
        distances = best.select("key", "best.*")
        if best.filter("improved").isEmpty():
            break
    non_sources = skew_join(
        links.filter(~F.col("is_source")).select("node", "key"), distances, "key"
    )
    non_sources = non_sources.groupBy("node").agg(nearest.alias("best"))
    sources = nodes.filter("is_source").select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("nearest")
    )
    return sources.union(
        non_sources.select("node", F.col("best.hops") + 1, "best.nearest")
    )


def find_local_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Map each node in ``range(n_nodes)`` to the minimum node in its component, given in-memory edges ``a``-``b``."""
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("root")
    return edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints)


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_root_per_node(edges).withColumnRenamed("node", "root")
    relinked = skew_join(edges, min_neighbours, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )
    return materialize(relinked)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew_join(edges, _min_root_per_node(edges), "node")
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("degree"), F.min("is_root").alias("only_root")
    )
    return degrees.filter("degree > 1 AND only_root = 0").isEmpty()


def _jump_pointers(open_chains: DataFrame, chains: DataFrame, source: str) -> DataFrame:
    successors = chains.select(
        F.struct("end", "n_steps", "open").alias("next"), F.col(source).alias("end")
    )
    return skew_join(open_chains, successors, "end", "left").select(
        source,
        F.coalesce("next.end", "end").alias("end"),
        (F.col("n_steps") + F.coalesce("next.n_steps", F.lit(0))).alias("n_steps"),
        F.coalesce("next.open", F.lit(False)).alias("open"),
    )


def _unsettled(labelled_links: DataFrame, n_passes: int) -> DataFrame:
    """Collect labelled keys per node, dropping nodes whose keys are all within ``n_passes`` hops and thus final."""
    # A node's keys were exploded from a single array, so they are safe to collect back into one row.
    nodes = labelled_links.groupBy("node").agg(
        F.collect_list(F.struct("key", "hops", "nearest")).alias("keys")
    )
    is_unsettled = F.exists(
        "keys", lambda key: key["hops"].isNull() | (key["hops"] > n_passes)
    )
    return nodes.filter(is_unsettled)


def _assign_regions(unsettled: DataFrame, chunk_rows: int) -> DataFrame:
    """Assign each ``node`` a ``region`` by connected component, salting components too large for one task."""
    edges = link_by_shared_key(
        unsettled.select("node", F.explode("keys.key").alias("key")), "node", "key"
    )
    labelled = label_groups(unsettled.select("node"), "node", edges, "root")
    salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("group_size") / chunk_rows))
    return materialize(
        labelled.select("node", F.xxhash64("root", salt).alias("region"))
    )


def _rebatch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Regroup a task's batches into nonempty batches of ``rows`` to ``2 * rows`` rows; the last may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            buffer.append(batch.slice(start, rows))
            n_buffered += buffer[-1].num_rows
            if n_buffered >= rows:
                yield pa.concat_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _collapse_to_stars(
    chunk_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with a star forest that has the same connected components."""
    for chunk in _rebatch(batches, chunk_rows):
        node_ids = pc.unique(pa.concat_arrays(chunk.columns)).sort()
        a, b = (pc.index_in(column, node_ids).to_numpy() for column in chunk.columns)
        root = find_local_roots(a, b, len(node_ids))
        leaves = np.flatnonzero(root != np.arange(len(node_ids)))
        yield pa.record_batch(
            [node_ids.take(leaves), node_ids.take(root[leaves])], names=["node", "root"]
        )


def _relax_distances(
    chunk_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Relax distances within each chunk of nodes until convergence, and yield the keys whose labels improved."""
    unreachable_hops = 2**40
    for chunk in _rebatch(batches, chunk_rows):
        node = pc.list_parent_indices(chunk.column(1)).to_numpy()
        keys, hops, nearest = chunk.column(1).flatten().flatten()
        keys = keys.dictionary_encode()
        key = keys.indices.to_numpy()
        sources, source_rank = np.unique(
            nearest.fill_null(0).to_numpy(), return_inverse=True
        )
        # Encode each label as a single integer that sorts by distance, then by source.
        initial_labels = np.empty(len(keys.dictionary), np.int64)
        initial_labels[key] = (
            hops.cast(pa.int64()).fill_null(unreachable_hops).to_numpy() * len(sources)
            + source_rank
        )
        labels = initial_labels.copy()
        nodes_by_key = _group_into_lists(key, node, len(labels))
        keys_by_node = _group_into_lists(node, key, chunk.num_rows)
        # Expand only the keys updated in the previous step, so the cost of a chain is linear in its length.
        frontier = np.flatnonzero(labels < unreachable_hops * len(sources))
        while len(frontier):
            neighbours, candidates = _min_message_per_recipient(
                keys_by_node,
                *_min_message_per_recipient(
                    nodes_by_key, frontier, labels[frontier] + len(sources)
                ),
            )
            is_better = candidates < labels[neighbours]
            frontier = neighbours[is_better]
            labels[frontier] = candidates[is_better]
        improved = np.flatnonzero(labels < initial_labels)
        new_hops, new_rank = np.divmod(labels[improved], len(sources))
        yield pa.record_batch(
            [
                keys.dictionary.take(improved),
                pa.array(new_hops, pa.int32()),
                pa.array(sources[new_rank]),
            ],
            names=["key", "hops", "nearest"],
        )


def _group_into_lists(
    group_ids: np.ndarray, values: np.ndarray, n_owners: int
) -> pa.Array:
    """Group ``values`` into one list per group id in ``range(n_owners)``."""
    order = np.argsort(group_ids, kind="stable")
    return pa.LargeListArray.from_arrays(
        np.searchsorted(group_ids[order], np.arange(n_owners + 1)), values[order]
    )


def _min_message_per_recipient(
    adjacency: pa.Array, senders: np.ndarray, messages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct recipients in the senders' ``adjacency`` lists and the minimum message sent to each."""
    neighbours = adjacency.take(senders)
    recipients, recipient_idx = np.unique(
        neighbours.flatten().to_numpy(), return_inverse=True
    )
    min_messages = np.full(len(recipients), np.iinfo(np.int64).max)
    np.minimum.at(
        min_messages,
        recipient_idx,
        messages[pc.list_parent_indices(neighbours).to_numpy()],
    )
    return recipients, min_messages
