"""Frequent phrase counting with a vertically partitioned suffix tree (ERA; Mansour et al., 2011).

A corpus's suffix tree does not fit on one machine, but the subtree under a sufficiently rare prefix does. Prefixes
are counted, and any with too many leaves is extended by one word until none is oversized. They are then packed into
groups that fit a memory budget, and each group's subtrees are built independently. A phrase's count is the sum over
the leaves under its node; only nodes above the subtrees span several groups and need aggregating across them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialweave.llm.batches import (
    Columns,
    bounded_slices,
    map_tasks,
    cache_per_worker,
    run_starts,
    split_text_batches,
)
from trialweave.llm.suffix_trees import PACKED_FIELDS, Paths, SuffixTree
from trialweave.operators.partitioning import n_cores, n_shuffle_partitions
from trialweave.workspace import materialize

UNKNOWN_LANGUAGE = "und"

# Per-task memory budget for one group's subtrees, and the approximate bytes per leaf per level while building them.
MEMORY_BUDGET_BYTES = 2**28
_BYTES_PER_SYMBOL = 32

# Maximum number of prefixes of each length listed in the plan, most frequent first. Each entry takes 12 bytes.
MAX_LISTED_PREFIXES = 2**21

# Fractions of a group's capacity. Prefixes above the first are extended. Those at or below the second are too small
# to be worth listing, and are hash-partitioned into groups whose average load factor is the third.
_EXTENDED_SHARE = 1 / 2
_LISTED_SHARE = 1 / 16
_HASHED_FILL = 2 / 3

# Lower bound on group capacity when it is reduced below the budget to spread a small corpus across all cores.
_MIN_SHARED_CAPACITY = 2**14

# Bytes of text a task builds into one tree before emitting it, and prefix counts it buffers for map-side combining.
_BLOCK_BYTES = 2**22
_COMBINE_BUFFER_SIZE = 2**20

_EXTENDED = -1


class PrefixPlan(NamedTuple):
    """A mapping from each prefix to the group that builds its subtree, as sorted ``hashes`` and their ``groups``.

    Unlisted prefixes are hash-partitioned into the first ``n_hashed`` groups. Hash collisions only affect routing,
    since the trees compare actual words, and leaving a prefix unlisted only makes its group larger.
    """

    hashes: np.ndarray = np.zeros(0, np.uint64)
    groups: np.ndarray = np.zeros(0, np.int32)
    n_hashed: int = 1

    @property
    def n_groups(self) -> int:
        """The number of groups. Group ids start at 0."""
        return max(self.n_hashed, int(self.groups.max(initial=0)) + 1)

    def group_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the group of each prefix, or ``_EXTENDED`` if it depends on the next word."""
        groups = ((hashes >> np.uint64(32)) % np.uint64(self.n_hashed)).astype(np.int32)
        if len(self.hashes):
            indices = np.minimum(
                np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
            )
            is_listed = self.hashes[indices] == hashes
            groups[is_listed] = self.groups[indices[is_listed]]
        return groups

    def route(self, prefix_hashes: Iterable[np.ndarray]) -> np.ndarray:
        """Return the group of each path from its prefix hashes, or ``_EXTENDED`` if all its prefixes are extended."""
        levels = iter(prefix_hashes)
        groups = self.group_of(next(levels))
        while (unassigned := groups == _EXTENDED).any() and (
            hashes := next(levels, None)
        ) is not None:
            groups[unassigned] = self.group_of(hashes[unassigned])
        return groups


def count_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    memory_budget_bytes: int = MEMORY_BUDGET_BYTES,
) -> DataFrame:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase``, ``n_words`` and ``count``. Texts are lowercased (A-Z only), split into segments at
    line breaks and ``.,;:!?``, then split into words at spaces and tabs. A phrase is consecutive words of one segment,
    joined by single spaces; occurrences may overlap. Each language with at least one word also gets a row for the
    empty phrase, holding its total word count.

    A null ``lang`` is treated as ``und`` and a null text as empty, and duplicate rows are each counted. Other columns
    are ignored, and empty input returns no rows. Counts are exact regardless of the memory budget.

    The corpus is scanned once per required prefix length, and once more to build the tree. Identical suffixes are
    combined map-side, and a frequent word or passage is spread across groups by the words that follow it.
    """
    if not 0 < max_words < 255:
        raise ValueError("max_words must be from 1 to 254")
    # The language is used as a tree symbol, so its encoding must be non-empty and contain no spaces.
    language = F.concat(F.lit("#"), F.hex(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))))
    texts = docs.select(language.alias("language"), "text")
    group_capacity = max(
        memory_budget_bytes // (_BYTES_PER_SYMBOL * (max_words + 1)), 1
    )
    plan = plan_prefix_groups(texts, max_words, group_capacity)
    shared_plan = cache_per_worker(docs.sparkSession, lambda: plan)

    packed = map_tasks(
        texts,
        partial(_emit_packed_subtrees, shared_plan, max_words),
        f"group int, {PACKED_FIELDS}",
    )
    partitioned = packed.repartitionById(plan.n_groups, "group").sortWithinPartitions(
        "group"
    )
    count_nodes = partial(
        _count_frequent_nodes, shared_plan, max_words, group_capacity, min_count
    )
    nodes = map_tasks(
        partitioned,
        count_nodes,
        "language string, phrase string, n_words int, count long",
    )
    totals = nodes.groupBy("language", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    frequent = totals.filter((F.col("count") >= min_count) | (F.col("n_words") == 0))
    lang = F.unhex(F.substring_index("language", "#", -1)).cast("string")
    return frequent.select(lang.alias("lang"), "phrase", "n_words", "count")


def plan_prefix_groups(
    texts: DataFrame, depth: int, room: int, max_listed: int = MAX_LISTED_PREFIXES
) -> PrefixPlan:
    """Partition the prefixes of ``texts`` (``language``, ``text``) into groups with a capacity of ``room`` leaves each.

    A prefix's size is the number of leaves that tasks will emit for it, so a passage counts once per text block however
    often it occurs there. A prefix at the full ``depth`` cannot be extended, but it only ever has one distinct leaf.
    """
    spark = texts.sparkSession
    n_tasks = max(n_cores(texts.sparkSession), n_shuffle_partitions(texts.sparkSession))
    extended = np.zeros(0, np.uint64)
    finalized = np.zeros(0, np.uint64)
    sizes = np.zeros(0, np.int64)
    n_unlisted_leaves = 0
    for n_words in range(1, depth + 1):
        partial_plan = PrefixPlan(
            np.unique(extended), np.full(len(extended), _EXTENDED, np.int32)
        )
        count_fn = partial(
            _count_prefixes,
            cache_per_worker(spark, lambda: partial_plan),
            depth,
            n_words,
        )
        prefixes = materialize(
            map_tasks(texts, count_fn, "hash long, n long")
            .groupBy("hash")
            .agg(F.sum("n").alias("n"))
        )
        total = prefixes.agg(F.sum("n")).first()[0] or 0
        if n_words == 1:
            room = min(
                room, max(total / (_HASHED_FILL * n_tasks), _MIN_SHARED_CAPACITY)
            )
        heavy_hitters = prefixes.filter(F.col("n") > _LISTED_SHARE * room)
        top_prefixes = (
            heavy_hitters.orderBy(F.desc("n"), "hash").limit(max_listed).toArrow()
        )
        hashes = top_prefixes["hash"].to_numpy().view(np.uint64)
        counts = top_prefixes["n"].to_numpy()
        n_unlisted_leaves += total - int(counts.sum())
        should_extend = (counts > _EXTENDED_SHARE * room) & (n_words < depth)
        extended = np.concatenate([extended, hashes[should_extend]])
        finalized = np.concatenate([finalized, hashes[~should_extend]])
        sizes = np.concatenate([sizes, counts[~should_extend]])
        if not should_extend.any():
            break

    n_hashed = max(math.ceil(n_unlisted_leaves / (_HASHED_FILL * room)), 1)
    largest_first = np.argsort(-sizes, kind="stable")
    groups = np.full(len(finalized) + len(extended), _EXTENDED, np.int32)
    for group, members in enumerate(
        bounded_slices(sizes[largest_first], room), n_hashed
    ):
        groups[largest_first[members]] = group
    hashes, first_indices = np.unique(
        np.concatenate([finalized, extended]), return_index=True
    )
    return PrefixPlan(hashes, groups[first_indices], n_hashed)


def _iter_block_paths(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[Paths]:
    return (
        Paths.of_texts(block["language"], block["text"], depth)
        for block in split_text_batches(batches, _BLOCK_BYTES)
    )


def _count_prefixes(
    plan: Callable[[], PrefixPlan],
    depth: int,
    n_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Count the leaves under each prefix of length ``n_words`` whose shorter prefixes were all extended."""
    partial_counts = pa.table(
        {"hash": pa.array([], pa.int64()), "n": pa.array([], pa.int64())}
    )
    for paths in _iter_block_paths(batches, depth):
        if len(partial_counts) > _COMBINE_BUFFER_SIZE:
            yield from partial_counts.to_batches()
            partial_counts = partial_counts[:0]
        levels = list(paths.prefix_hashes())
        unassigned = (
            plan().route(levels[: n_words - 1]) == _EXTENDED
            if n_words > 1
            else slice(None)
        )
        prefixes = levels[n_words - 1][unassigned]
        leaves = levels[-1][unassigned]
        order = np.argsort(leaves)
        hashes, counts = np.unique(
            prefixes[order[run_starts(leaves[order])]].view(np.int64),
            return_counts=True,
        )
        combined = pa.concat_tables(
            [partial_counts, pa.table({"hash": hashes, "n": counts})]
        )
        partial_counts = (
            combined.group_by("hash", use_threads=False)
            .aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
        )
    yield from partial_counts.to_batches()


def _emit_packed_subtrees(
    plan: Callable[[], PrefixPlan], depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for paths in _iter_block_paths(batches, depth):
        # A full path can only be routed to _EXTENDED through a hash collision with a shorter prefix; use group 0.
        yield SuffixTree(
            paths, np.maximum(plan().route(paths.prefix_hashes()), 0)
        ).pack()


def _count_frequent_nodes(
    plan: Callable[[], PrefixPlan],
    depth: int,
    room: int,
    min_count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield the frequent nodes of each group's subtrees, and the group's partial count for every node above them."""
    for _, parts in groupby(
        _split_batches_by_group(batches), lambda part: part["group"][0].as_py()
    ):
        tree = _merge_packed_trees(parts, depth, room)
        first_leaves, totals = tree.nodes(0)
        yield _build_node_rows(tree, 0, first_leaves, totals)
        for n_words, hashes in enumerate(tree.leaves.prefix_hashes(), 1):
            first_leaves, totals = tree.nodes(n_words)
            should_emit = (totals >= min_count) | (
                plan().group_of(hashes[first_leaves]) == _EXTENDED
            )
            yield _build_node_rows(
                tree, n_words, first_leaves[should_emit], totals[should_emit]
            )


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(run_starts(batch["group"].to_numpy())).tolist()
        yield from (
            batch[start:stop]
            for start, stop in zip(starts, [*starts[1:], batch.num_rows])
        )


def _merge_packed_trees(
    parts: Iterator[pa.RecordBatch], depth: int, room: int
) -> SuffixTree:
    """Merge packed trees into one, compacting the buffer whenever more than ``room`` new leaves have accumulated."""

    def build_tree(packed: list[pa.RecordBatch]) -> SuffixTree:
        paths = Paths.unpack(pa.concat_batches(packed), depth)
        return SuffixTree(paths, np.zeros(len(paths.counts), np.int32))

    buffer, n_leaves = [], 0
    for part in parts:
        if n_leaves > room:
            buffer = [pa.record_batch(build_tree(buffer).pack()).cast(part.schema)]
            n_leaves = 0
        buffer.append(part)
        n_leaves += pc.sum(pc.binary_length(part["added"])).as_py()
    return build_tree(buffer)


def _build_node_rows(
    tree: SuffixTree, n_words: int, leaves: np.ndarray, totals: np.ndarray
) -> Columns:
    words = [tree.spell(leaves, level) for level in range(1, n_words + 1)]
    phrases = (
        pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()))
        if words
        else [""] * len(leaves)
    )
    n_words = np.full(len(leaves), n_words)
    return {
        "language": tree.spell(leaves, 0),
        "phrase": phrases,
        "n_words": n_words,
        "count": totals,
    }
