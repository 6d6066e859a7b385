"""Similarity self-join of texts using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each text has one MinHash label per tree. A tree is a prefix trie stored as a sorted list of labels, so the texts
under a node are contiguous. Similar texts share a long prefix in some tree. The search starts at the deepest nodes
and shortens the prefix until the target recall is reached, verifying every candidate pair exactly.

Pairs are never materialized as rows. The texts under a node are compared as matrices in tiles of bounded size, and
a tile emits only each text's link count and one text it is connected to. Each pair is assigned to the first tree in
which it collides, so it is counted once, and a text is shuffled only to the tiles where it has such a pair.

Dense clusters of near-duplicates skip pairwise comparison. Jaccard distance is a metric, so all texts within half
the maximum distance of one shingle set are mutually linked. They form a core, whose links are counted by aggregation.
"""

import logging
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialweave.llm.batches import Columns, map_tasks, rebatch_by_group
from trialweave.llm.shingles import (
    LABEL_SYMBOLS,
    SYMBOL_BITS,
    consensus_similarity,
    jaccard_matrix,
)
from trialweave.operators.graph import connected_components, find_local_roots
from trialweave.operators.partitioning import n_cores, n_shuffle_partitions
from trialweave.operators.skew import skew_join
from trialweave.workspace import materialize

_log = logging.getLogger(__name__)

_NODE_KEYS = ["tree", "prefix"]
_TILE_KEYS = [*_NODE_KEYS, "low", "high"]
_LINK_SCHEMA = "text_id long, connected_to long, n_linked_rows long, n_linked_texts long, n_marginal long"

# Maximum number of extra levels to search beyond the depth that guarantees the target recall.
_SPARE_LEVELS = 2

# Number of texts sampled to pick a cluster's centre shingles by majority vote. Affects performance, never the links.
_N_VOTERS = 7

# Prevents floating-point error from including a text that lies just outside a core.
_ROUNDING_TOLERANCE = 1e-9


class ForestConfig(NamedTuple):
    """Similarity and search settings for the LSH forest.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. A tile compares two blocks, each limited to roughly ``block_texts`` texts and ``block_words`` words.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    n_trees: int = 32
    block_texts: int = 1000
    block_words: int = 500_000

    def recall(self, depth: int) -> float:
        """Return the probability that a pair exactly at the threshold shares ``depth`` symbols in some tree."""
        return 1 - (1 - self.threshold**depth) ** self.n_trees

    def depths(self) -> range:
        """Return the prefix lengths to search, descending from the longest that meets the target recall."""
        valid_depths = [
            depth
            for depth in range(1, LABEL_SYMBOLS)
            if self.recall(depth) >= self.target_recall
        ]
        if not valid_depths:
            raise ValueError(
                f"{self.n_trees} trees cannot reach a recall of {self.target_recall} at this threshold"
            )
        return range(valid_depths[-1], max(valid_depths[-1] - _SPARE_LEVELS, 1) - 1, -1)


def link_texts(
    texts: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    forest: ForestConfig,
    count_links: bool = True,
) -> DataFrame:
    """Link similar texts, returning ``text_id``, one text it is ``connected_to``, and a partial ``n_linked_rows``.

    ``texts`` is a materialized DataFrame of distinct texts: ``text_id``, ``labels``, ``n_words`` and ``n_copies``.
    ``with_text`` adds the ``text`` column to a materialized DataFrame of ids. The output rows connect all linked
    texts, and summing ``n_linked_rows`` for a text gives the total copies of all texts it is linked to.

    After each depth, the links that a longer prefix would have missed are counted. If their fraction exceeds the miss
    rate allowed by the target recall, the corpus has many pairs near the threshold and the prefix is shortened again.

    A dense cluster's core is found by comparing each of its texts with the centre once. Only pairs with a text outside
    the core are then verified individually, in tiles. If ``count_links`` is false, connectivity is the same but the
    counts are invalid: the texts of an oversized node are first compared with a single pivot, and pairs connected by
    that pass are then skipped.
    """
    depths = forest.depths()
    candidate_leaves = _find_candidate_leaves(texts, depths[-1])

    def get_leaves_at_depth(depth: int) -> DataFrame:
        prefix = F.shiftright("label", _suffix_bits(depth)).alias("prefix")
        return candidate_leaves.filter(F.col("shared") >= depth).select(
            "tree", prefix, "text_id", "n_words"
        )

    cores = (
        _find_cluster_cores(get_leaves_at_depth(depths[0]), texts, with_text, forest)
        if count_links
        else None
    )
    if cores is None:
        link_dfs, texts_with_core = [], texts.withColumn("core", F.col("text_id"))
    else:
        link_dfs = [cores]
        core_roots = cores.select("text_id", F.col("connected_to").alias("root"))
        texts_with_core = texts.join(core_roots, "text_id", "left").withColumn(
            "core", F.coalesce("root", "text_id")
        )

    def find_links(leaves: DataFrame, search: _SearchLevel) -> DataFrame:
        tiles = _tiles(leaves, texts_with_core, forest)
        candidates = _repartition_by_tile(tiles).mapInArrow(
            partial(_filter_candidate_rows, search), tiles.schema.toNullable()
        )
        return materialize(
            map_tasks(
                _repartition_by_tile(with_text(materialize(candidates))),
                partial(_verify, search),
                _LINK_SCHEMA,
            )
        )

    for depth in depths:
        search = _SearchLevel(forest, depth, takes_deeper=depth == depths[0])
        leaves, level_dfs = get_leaves_at_depth(depth), []
        if cores is not None:
            leaves = _mark_largest_cluster(leaves, core_roots)
        elif (
            count_links
            or (oversized_nodes := _find_oversized_nodes(leaves, forest)).isEmpty()
        ):
            leaves = leaves.withColumn("settled", F.lit(False))
        else:
            leaves_with_pivot = skew_join(
                leaves, oversized_nodes, _NODE_KEYS
            ).withColumn("settled", F.col("text_id") != F.col("pivot"))
            level_dfs.append(find_links(leaves_with_pivot, search))
            leaves = _mark_largest_cluster(
                leaves,
                find_linked_components(reduce(DataFrame.union, link_dfs + level_dfs)),
            )
        level_dfs.append(find_links(leaves, search))
        link_dfs += level_dfs
        n_links = _count_links(link_dfs, "n_linked_texts")
        n_marginal = _count_links(level_dfs, "n_marginal")
        _log.info(
            "prefixes of %d symbols: %d links, %d of which no longer one finds",
            depth,
            n_links,
            n_marginal,
        )
        if n_marginal <= (1 - forest.target_recall) * n_links:
            break
    else:
        _log.warning(
            "many pairs lie near the threshold; each was found with a chance of %.6f",
            forest.recall(depth),
        )
    return reduce(DataFrame.union, link_dfs)


def find_linked_components(links: DataFrame) -> DataFrame:
    """Return the component ``root`` of each ``text_id`` connected to a smaller id in the output of ``link_texts``."""
    edges = links.select(F.col("text_id").alias("a"), F.col("connected_to").alias("b"))
    return connected_components(edges).withColumnRenamed("node", "text_id")


class _SearchLevel(NamedTuple):
    """One level of the search. Only the first level includes pairs that also collide at a greater depth."""

    forest: ForestConfig
    depth: int
    takes_deeper: bool


class _Tile(NamedTuple):
    """The ``rows`` of a batch whose ``left`` and ``right`` blocks are compared. The two blocks may be the same."""

    rows: slice
    tree: int
    labels: np.ndarray
    cores: np.ndarray
    left: slice
    right: slice

    def meet(self, depth: int, n_trees: int | None = None) -> np.ndarray:
        """Return a mask of the pairs that share a ``depth``-symbol prefix in any of the first ``n_trees`` trees."""
        prefixes = self.labels[:, :n_trees] >> _suffix_bits(depth)
        return (prefixes[self.left, None] == prefixes[None, self.right]).any(axis=2)

    def candidates(self, search: _SearchLevel) -> np.ndarray:
        """Return a mask of the candidate pairs assigned exclusively to this tile."""
        mask = (
            self.cores[self.left, None] != self.cores[None, self.right]
        ) & ~self.meet(search.depth, self.tree)
        if not search.takes_deeper:
            mask &= ~self.meet(search.depth + 1)
        return np.triu(mask, 1) if self.left == self.right and mask.any() else mask

    def per_text(
        self, pairs: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each text's number of neighbours in ``pairs``, or the sum of their ``weights``."""
        weights = np.ones(len(self.labels), np.int64) if weights is None else weights
        totals = np.zeros(len(self.labels), np.int64)
        totals[self.left] += pairs @ weights[self.right]
        totals[self.right] += weights[self.left] @ pairs
        return totals


def _suffix_bits(depth: int) -> int:
    return (LABEL_SYMBOLS - depth) * SYMBOL_BITS


def _find_candidate_leaves(texts: DataFrame, min_depth: int) -> DataFrame:
    """Return the leaves that share at least ``min_depth`` symbols with another in their tree, with the match depth.

    The range partitioning key includes the id, so even a heavily skewed label is spread across tasks.
    """
    leaves = texts.select(
        "text_id", "n_words", F.posexplode("labels").alias("tree", "label")
    )
    sorted_leaves = leaves.repartitionByRange(
        "tree", "label", "text_id"
    ).sortWithinPartitions("label", "tree")
    schema = "text_id long, n_words long, tree int, label long, shared int"
    return materialize(
        map_tasks(sorted_leaves, partial(_compute_match_depths, min_depth), schema)
    )


def _compute_match_depths(
    min_depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Compute each leaf's longest common prefix from its sorted neighbours, and drop leaves below ``min_depth``.

    The depth is overestimated where it is uncertain, as at batch boundaries, which only costs an extra count.
    """
    for batch in batches:
        labels = batch["label"].to_numpy()
        diff_bits = labels[1:] ^ labels[:-1]
        adjacent_depths = sum(
            diff_bits >> _suffix_bits(depth) == 0
            for depth in range(1, LABEL_SYMBOLS + 1)
        )
        adjacent_depths = np.pad(adjacent_depths, 1, constant_values=LABEL_SYMBOLS)
        match_depths = np.maximum(adjacent_depths[:-1], adjacent_depths[1:])
        filtered = batch.filter(match_depths >= min_depth)
        yield {
            **dict(zip(filtered.column_names, filtered.columns)),
            "shared": match_depths[match_depths >= min_depth],
        }


def _count_links(link_dfs: list[DataFrame], column: str) -> int:
    """Sum ``column`` and halve the total, since each link is reported by both of its endpoints."""
    return (reduce(DataFrame.union, link_dfs).agg(F.sum(column)).first()[0] or 0) // 2


def _n_blocks(condition: Column, forest: ForestConfig) -> Column:
    """Return an aggregate expression for the number of blocks needed by the leaves matching ``condition``."""
    n_texts = F.count_if(condition)
    n_words = F.sum(F.col("n_words") * condition.cast("int"))
    return F.least(
        F.ceil(F.greatest(n_texts / forest.block_texts, n_words / forest.block_words)),
        n_texts,
    )


def _find_oversized_nodes(leaves: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return the nodes whose texts exceed one block, each with its minimum ``text_id`` as ``pivot``."""
    nodes = leaves.groupBy(_NODE_KEYS).agg(
        _n_blocks(F.lit(True), forest).alias("n"), F.min("text_id").alias("pivot")
    )
    return materialize(nodes.filter("n > 1").drop("n"))


def _find_cluster_cores(
    leaves: DataFrame,
    texts: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    forest: ForestConfig,
) -> DataFrame | None:
    """Return one link row per core member, ``connected_to`` the core's minimum id, or None if there are no cores.

    Each text is assigned to the cluster of the smallest pivot it collides with, so cores never overlap. The same
    sampled voters are replicated to every block of a cluster, so all its blocks compute the same centre.
    """
    oversized_nodes = _find_oversized_nodes(leaves, forest)
    if oversized_nodes.isEmpty():
        return None
    leaves_with_pivot = skew_join(leaves, oversized_nodes, _NODE_KEYS)
    members = materialize(
        leaves_with_pivot.groupBy("text_id", "n_words").agg(
            F.min("pivot").alias("pivot")
        )
    )
    voters = F.array(
        *(
            F.min_by("text_id", F.xxhash64("text_id", F.lit(seed)))
            for seed in range(_N_VOTERS)
        )
    )
    cluster_stats = members.groupBy("pivot").agg(
        _n_blocks(F.lit(True), forest).alias("n_blocks"), voters.alias("voters")
    )
    clusters = materialize(cluster_stats)
    assigned_block = F.pmod(F.xxhash64("text_id"), "n_blocks").alias("block")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block")
    member_rows = skew_join(members, clusters.drop("voters"), "pivot").select(
        "pivot", assigned_block, "text_id"
    )
    voter_rows = clusters.select(
        "pivot", all_blocks, F.explode(F.array_distinct("voters")).alias("text_id")
    )
    block_rows = materialize(
        member_rows.withColumn("votes", F.lit(False)).union(
            voter_rows.withColumn("votes", F.lit(True))
        )
    )
    blocks = _repartition_by_keys(with_text(block_rows), ["pivot", "block"])
    core_members = map_tasks(
        blocks, partial(_filter_near_centre, forest), "text_id long, pivot long"
    )
    core_members = materialize(
        core_members.join(texts.select("text_id", "n_copies"), "text_id")
    )
    agg_exprs = (
        F.min("text_id").alias("least"),
        F.sum("n_copies").alias("n_rows"),
        F.count("*").alias("n_texts"),
    )
    links = skew_join(
        core_members,
        core_members.groupBy("pivot").agg(*agg_exprs).filter("n_texts > 1"),
        "pivot",
    ).select(
        "text_id",
        F.col("least").alias("connected_to"),
        (F.col("n_rows") - F.col("n_copies")).alias("n_linked_rows"),
        (F.col("n_texts") - 1).alias("n_linked_texts"),
        F.lit(0).cast("long").alias("n_marginal"),
    )
    return None if (links := materialize(links)).isEmpty() else links


def _filter_near_centre(
    forest: ForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch, groups in rebatch_by_group(batches, ["pivot", "block"]):
        for rows in groups:
            block = batch[rows]
            is_voter = block["votes"].to_numpy(zero_copy_only=False)
            similarity = consensus_similarity(
                block["text"], forest.shingle_words, is_voter
            )
            in_core = ~is_voter & (
                similarity > (1 + forest.threshold) / 2 + _ROUNDING_TOLERANCE
            )
            yield {name: block[name].filter(in_core) for name in ("text_id", "pivot")}


def _mark_largest_cluster(leaves: DataFrame, roots: DataFrame) -> DataFrame:
    """Within each node, mark as ``settled`` the largest group of texts that share a ``root`` in ``roots``."""
    leaves_with_root = materialize(leaves.join(roots, "text_id", "left"))
    sizes = leaves_with_root.dropna(subset="root").groupBy(*_NODE_KEYS, "root").count()
    largest = sizes.groupBy(_NODE_KEYS).agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    is_settled = F.coalesce(F.col("root") == F.col("largest"), F.lit(False))
    return materialize(
        skew_join(leaves_with_root, largest, _NODE_KEYS, "left").select(
            *leaves.columns, is_settled.alias("settled")
        )
    )


def _tiles(leaves: DataFrame, texts: DataFrame, forest: ForestConfig) -> DataFrame:
    """Split each node's leaves into blocks, and replicate each leaf to every block pair it is compared in.

    ``settled`` leaves go in the higher-numbered blocks, which are compared only with the open (unsettled) blocks.
    """
    is_settled = F.col("settled")
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    nodes = leaves.groupBy(_NODE_KEYS).agg(
        _n_blocks(~is_settled, forest).alias("n_open"),
        _n_blocks(is_settled, forest).alias("n_settled"),
        F.count("*").alias("n"),
    )
    members = skew_join(
        leaves.select(*_NODE_KEYS, "text_id", is_settled),
        nodes.filter("n > 1 AND n_open > 0"),
        _NODE_KEYS,
    )
    id_hash = F.xxhash64("text_id")
    replicated = members.join(
        texts.select("text_id", "core", "n_copies", "labels"), "text_id"
    ).select(
        "*",
        F.when(is_settled, n_open + F.pmod(id_hash, n_settled))
        .otherwise(F.pmod(id_hash, n_open))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0), n_open + F.when(is_settled, 0).otherwise(n_settled) - 1
            )
        ).alias("other"),
    )
    block_pair = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    return replicated.select(
        "tree", "prefix", *block_pair, "block", "text_id", "core", "n_copies", "labels"
    )


def _repartition_by_keys(
    rows: DataFrame, keys: list[str], *sort_cols: str
) -> DataFrame:
    """Repartition and sort by ``keys``, using more partitions than the data size alone would call for."""
    spark = rows.sparkSession
    return rows.repartition(
        max(n_cores(spark), n_shuffle_partitions(spark)), *keys
    ).sortWithinPartitions(*keys, *sort_cols)


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return _repartition_by_keys(df, _TILE_KEYS, "block")


def _iter_tiles(batch: pa.RecordBatch, groups: list[slice]) -> Iterator[_Tile]:
    labels = batch["labels"].flatten().to_numpy().reshape(batch.num_rows, -1)
    tree, low, high, block, cores = (
        batch[name].to_numpy() for name in ("tree", "low", "high", "block", "core")
    )
    for rows in groups:
        left = right = slice(None)
        if low[rows.start] != high[rows.start]:
            n_left = np.searchsorted(block[rows], high[rows.start])
            left, right = slice(n_left), slice(n_left, None)
        yield _Tile(rows, tree[rows.start], labels[rows], cores[rows], left, right)


def _filter_candidate_rows(
    search: _SearchLevel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the rows that belong to at least one candidate pair in their tile."""
    for batch, groups in rebatch_by_group(batches, _TILE_KEYS):
        has_candidate = np.zeros(batch.num_rows, bool)
        for tile in _iter_tiles(batch, groups):
            if (candidates := tile.candidates(search)).any():
                has_candidate[tile.rows] = tile.per_text(candidates) > 0
        yield batch.filter(has_candidate)


def _verify(
    search: _SearchLevel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch, groups in rebatch_by_group(batches, _TILE_KEYS):
        ids = batch["text_id"].to_numpy()
        n_copies = batch["n_copies"].to_numpy()
        connected_to, n_rows, n_texts, n_marginal = np.zeros(
            (4, batch.num_rows), np.int64
        )
        for tile in _iter_tiles(batch, groups):
            rows = tile.rows
            indices = np.arange(len(tile.labels))
            similarity = jaccard_matrix(
                batch["text"][rows], search.forest.shingle_words, tile.left, tile.right
            )
            links = tile.candidates(search) & (similarity >= search.forest.threshold)
            left_idx, right_idx = np.nonzero(links)
            connected_to[rows] = ids[rows][
                find_local_roots(
                    indices[tile.left][left_idx],
                    indices[tile.right][right_idx],
                    len(indices),
                )
            ]
            n_rows[rows], n_texts[rows] = tile.per_text(
                links, n_copies[rows]
            ), tile.per_text(links)
            n_marginal[rows] = tile.per_text(links & ~tile.meet(search.depth + 1))
        is_linked = n_texts > 0
        yield {
            "text_id": ids[is_linked],
            "connected_to": connected_to[is_linked],
            "n_linked_rows": n_rows[is_linked],
            "n_linked_texts": n_texts[is_linked],
            "n_marginal": n_marginal[is_linked],
        }
