"""Detect and remove benchmark contamination in training text using a suffix automaton of the benchmark items."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialweave.functions.text import literal_array
from trialweave.llm.batches import (
    Columns,
    map_tasks,
    map_texts,
    offsets,
    cache_per_worker,
    split_text_batches,
    make_text_udf,
)
from trialweave.llm.suffix_automaton import SuffixAutomaton
from trialweave.llm.window_filter import find_possible_members, build_filter
from trialweave.llm.words import (
    SPANS_TYPE,
    WordBatch,
    byte_class,
    chain_hashes,
    replace_spans,
    sliding_reduce,
)
from trialweave.operators.skew import fanned_out_join, skew_join
from trialweave.workspace import materialize

# Placeholder for a removed span. It counts as a word, so the surrounding words cannot form a new match.
GAP_MARKER = "[\N{HORIZONTAL ELLIPSIS}]"

# Maximum bytes of item text per shard. The automaton for a full shard uses about 200 MB.
SHARD_BYTES = 2**21

# Target bytes of document text per task. A hot shard gets several tasks, each of which builds its automaton.
TASK_BYTES = 2**26

# Documents with a higher fraction of matched words are dropped instead of redacted.
MAX_HIT_SHARE = 0.5

_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")

_MATCH_FIELDS = f"n_words long, n_hit long, longest_match long, items array<string>, spans {SPANS_TYPE}, rest string"
_SHARD_MATCH_FIELDS = f"longest_match long, items array<string>, word_runs {SPANS_TYPE}"


class MatchThresholds(NamedTuple):
    """A word sequence shared with an item matches if it has ``min_words`` or covers ``min_coverage`` of the item."""

    min_words: int = 10
    min_coverage: float = 1.0

    def window(self, n_item_words: int) -> int:
        """Return the minimum match length, in words, for an item of the given length."""
        return max(min(self.min_words, math.ceil(self.min_coverage * n_item_words)), 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Match the full text of each document against the ``text`` of every ``benchmark`` item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A word is a hit if it is
    part of a sequence that is shared with an item and meets ``limits``. Each output row has ``doc_id``, ``n_words``,
    ``n_hit``, ``longest_match``, ``items`` (sorted ids of the matched items, as strings), ``spans`` (matched ranges
    in code points), and ``text`` with those spans replaced by ``GAP_MARKER``. ``item_id`` may have any type.

    A benchmark of up to ``shard_bytes`` needs one pass and no shuffle. For a larger one, the corpus is scanned twice
    with a prefilter built from all benchmark windows. Only candidate texts are materialized and shuffled; they are
    deduplicated and routed to the shards that share a window with them. Shards are built in parallel. Both paths
    return the same result.

    Null and empty texts have no words in either input. Every row of ``docs`` produces an output row, including
    duplicates and rows with null ids. Duplicate items count once; an item with a null id produces hits but is not
    listed in ``items``. Other columns are ignored, and an empty benchmark matches nothing.
    """
    matched = _match_documents(
        docs.select("doc_id", "text"), benchmark, limits, shard_bytes
    )
    fields = (
        f"found.{name}"
        for name in ("n_words", "n_hit", "longest_match", "items", "spans")
    )
    return matched.select(
        "doc.doc_id", *fields, F.coalesce("found.rest", "doc.text").alias("text")
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    max_hit_share: float = MAX_HIT_SHARE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Redact ``text`` as in ``find_contamination`` and drop rows with over ``max_hit_share`` of their words matched.

    Other columns and rows without a match are unchanged.
    """
    matched = _match_documents(docs, benchmark, limits, shard_bytes)
    filtered = matched.filter(
        F.col("found.n_hit") <= max_hit_share * F.col("found.n_words")
    )
    redacted_doc = F.col("doc").withField("text", F.coalesce("found.rest", "doc.text"))
    return filtered.select(redacted_doc.alias("doc")).select("doc.*")


def _match_documents(
    docs: DataFrame, benchmark: DataFrame, limits: MatchThresholds, shard_bytes: int
) -> DataFrame:
    """Return each input row as a ``doc`` struct, with its match results in a ``found`` struct."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text") != "")
        .distinct()
    )
    rows = docs.select(F.struct("*").alias("doc"))
    n_shards = _count_shards(items, shard_bytes)
    if n_shards == 1:
        index = cache_per_worker(
            rows.sparkSession, partial(_ItemIndex, items.toArrow(), limits)
        )
        return rows.withColumn(
            "found", make_text_udf(partial(_scan, index), _MATCH_FIELDS)("doc.text")
        )

    items = materialize(items.withColumn("shard", _shard_id(n_shards)))
    windows = materialize(
        map_texts(
            items, partial(_hash_item_windows, limits), "size int, hash long, shard int"
        )
    )
    screened = rows.withColumn("screen", _make_prefilter_udf(windows)("doc.text"))
    is_candidate = F.size("screen.hashes") > 0
    digest = F.sha2("doc.text", 256).alias("digest")
    candidates = materialize(
        screened.filter(is_candidate).select("doc", digest, "screen.hashes")
    )
    shard_matches = _match_routed_texts(
        candidates, _route_to_shards(candidates, windows), items, n_shards, limits
    )
    merged_matches = make_text_udf(_merge_shard_matches, _MATCH_FIELDS)(
        "doc.text", "notes"
    ).alias("found")
    empty_match = F.struct(
        "screen.n_words", F.lit(0), F.lit(0), F.array(), F.array(), F.lit(None)
    )
    clean_docs = screened.filter(~is_candidate).select(
        "doc", empty_match.cast(StructType.fromDDL(_MATCH_FIELDS))
    )
    return (
        skew_join(candidates.drop("hashes"), shard_matches, "digest", "left")
        .select("doc", merged_matches)
        .union(clean_docs)
    )


def _make_prefilter_udf(windows: DataFrame) -> Callable[..., Column]:
    """Build a UDF that returns a text's ``n_words`` and the ``hashes`` of its windows that may match an item."""
    filter_cells = build_filter(windows, windows.count())
    sizes = [size for (size,) in windows.select("size").distinct().collect()]
    get_filter_cells = cache_per_worker(windows.sparkSession, lambda: filter_cells)
    return make_text_udf(
        partial(_find_candidate_hashes, get_filter_cells, sizes),
        "n_words long, hashes array<long>",
    )


def _hash_item_windows(limits: MatchThresholds, items: pa.RecordBatch) -> Columns:
    words = _normalize_words(items["text"])
    word_hashes = words.hashes()
    sizes = np.array([limits.window(n_words) for n_words in words.counts])
    chunks = []
    for size in np.unique(sizes).tolist():
        starts = words.window_starts(size)
        starts = starts[sizes[words.owner[starts]] == size]
        chunks.append(
            (
                words.owner[starts],
                sliding_reduce(chain_hashes, word_hashes, size)[starts].view(np.int64),
            )
        )
    item_indices, window_hashes = map(np.concatenate, zip(*chunks))
    return {
        "size": sizes[item_indices],
        "hash": window_hashes,
        "shard": items["shard"].to_numpy()[item_indices],
    }


def _find_candidate_hashes(
    cells: Callable[[], np.ndarray], sizes: list[int], texts: pa.Array
) -> Columns:
    words = _normalize_words(texts)
    word_hashes = words.hashes()
    candidate_hashes = [set() for _ in range(len(texts))]
    for size in sizes:
        starts = words.window_starts(size)
        window_hashes = sliding_reduce(chain_hashes, word_hashes, size)[starts]
        passed = find_possible_members(cells(), window_hashes)
        for row, window_hash in zip(
            words.owner[starts[passed]].tolist(),
            window_hashes[passed].view(np.int64).tolist(),
        ):
            candidate_hashes[row].add(window_hash)
    return {"n_words": words.counts, "hashes": list(map(sorted, candidate_hashes))}


def _route_to_shards(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Materialize a routing table of each text's ``digest`` and ``n_bytes`` per ``shard`` it shares a window with."""
    lookups = candidates.select(
        "digest", F.octet_length("doc.text").alias("n_bytes"), "hashes"
    ).distinct()
    lookups = lookups.select("digest", "n_bytes", F.explode("hashes").alias("hash"))
    return materialize(
        fanned_out_join(lookups, windows.drop("size").distinct(), "hash")
        .drop("hash")
        .distinct()
    )


def _match_routed_texts(
    candidates: DataFrame,
    routes: DataFrame,
    items: DataFrame,
    n_shards: int,
    limits: MatchThresholds,
) -> DataFrame:
    """Return the per-shard matches of each ``digest`` as ``notes``. The driver collects only one number per shard."""
    bytes_by_shard = dict(routes.groupBy("shard").sum("n_bytes").collect())
    task_offsets = offsets(
        np.array(
            [
                math.ceil(bytes_by_shard.get(shard, 0) / TASK_BYTES)
                for shard in range(n_shards)
            ]
        )
    ).tolist()
    start, stop = (
        F.get(literal_array(task_offsets, "int"), F.col("shard") + step)
        for step in (0, 1)
    )
    task_items = items.filter(start < stop).select(
        F.explode(F.sequence(start, stop - 1)).alias("task"), "item_id", "text"
    )
    texts = candidates.select("digest", "doc.text").distinct().join(routes, "digest")
    task_texts = texts.select(
        (start + F.pmod(F.hash("digest"), stop - start)).alias("task"), "digest", "text"
    )
    partitioned = task_items.unionByName(
        task_texts, allowMissingColumns=True
    ).repartitionById(max(task_offsets[-1], 1), "task")
    items_first = partitioned.sortWithinPartitions(F.asc_nulls_first("digest"))
    shard_matches = map_tasks(
        items_first,
        partial(_scan_shard, limits),
        f"digest string, {_SHARD_MATCH_FIELDS}",
    )
    match_struct = F.struct(*shard_matches.drop("digest").columns)
    return materialize(
        shard_matches.groupBy("digest").agg(F.collect_list(match_struct).alias("notes"))
    )


def _count_shards(items: DataFrame, shard_bytes: int) -> int:
    """Find a shard count at which each hash shard holds at most ``shard_bytes``, excluding its largest item."""
    item_size = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_shards = 1
    while True:
        shard_sizes = items.groupBy(_shard_id(n_shards)).agg(
            (F.sum(item_size) - F.max(item_size)).alias("size")
        )
        max_size = shard_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= shard_bytes:
            return n_shards
        n_shards = math.ceil(n_shards * max_size / shard_bytes)


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)).cast("int")


def _normalize_words(texts: pa.Array) -> WordBatch:
    return WordBatch(pc.ascii_lower(texts), _WORD_BYTES)


class _ItemIndex:
    """Suffix automaton over benchmark items, with each minimum-length match window marked with its item ids."""

    def __init__(self, items: pa.Table, limits: MatchThresholds):
        words = _normalize_words(items["text"].combine_chunks())
        tokens, vocabulary = words.numbered()
        sequences = [
            item_tokens.tolist() for item_tokens in np.split(tokens, words.bounds[1:-1])
        ]
        self._numbers = {
            word: token_id for token_id, word in enumerate(vocabulary.to_pylist())
        }
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._shortest = min(
            (limits.window(len(sequence)) for sequence in sequences if sequence),
            default=1,
        )
        self._windows = defaultdict(dict)
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            size = limits.window(len(sequence))
            for state, match_length in automaton.follow(sequence, size):
                if match_length == size:
                    self._windows[state].setdefault(size, []).append(item_id)
        # Nearest marked state on each state's suffix link chain, including the state itself; 0 if there is none.
        self._marked = [0] * len(automaton.link)
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.length.__getitem__
        ):
            self._marked[state] = (
                state if state in self._windows else self._marked[automaton.link[state]]
            )

    def matches(self, words: WordBatch) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start word index, size, state, length of the longest match ending there) per matched window."""
        vocab_indices, vocabulary = words.numbered()
        vocab_words = vocabulary.to_numpy(zero_copy_only=False)
        tokens = np.array(
            [self._numbers.get(word, -1) for word in vocab_words], np.int64
        )[vocab_indices]
        # Out-of-vocabulary words reset the automaton, so skip runs between them that are too short to match.
        firsts, lasts = words.runs(tokens >= 0)
        is_long_enough = lasts - firsts + 1 >= self._shortest
        for first, last in zip(
            firsts[is_long_enough].tolist(), lasts[is_long_enough].tolist()
        ):
            steps = self._automaton.follow(tokens[first : last + 1].tolist())
            for end, (state, match_length) in enumerate(steps, first + 1):
                while state := self._marked[state]:
                    yield from (
                        (end - size, size, state, match_length)
                        for size in self._windows[state]
                        if size <= match_length
                    )
                    state = self._automaton.link[state]

    def items(self, state: int, size: int) -> list[str | None]:
        """Return the ids of the items matched by the window with this state and size."""
        return self._windows[state][size]

    def find(self, words: WordBatch) -> tuple[np.ndarray, list[int], list[set[str]]]:
        """Return a per-word hit mask, plus the longest match length and matched item ids for each text."""
        starts, sizes, states, lengths = np.fromiter(
            self.matches(words), np.dtype((np.int64, 4))
        ).T
        longest_matches = [
            max(text_lengths, default=0)
            for text_lengths in words.by_text(starts, lengths.tolist())
        ]
        windows = words.by_text(starts, zip(states.tolist(), sizes.tolist()))
        items = [
            {item for window in set(text_windows) for item in self.items(*window)}
            - {None}
            for text_windows in windows
        ]
        return words.covered(starts, sizes), longest_matches, items


def _scan(index: Callable[[], _ItemIndex], texts: pa.Array) -> Columns:
    words = _normalize_words(texts)
    return _build_match_columns(texts, words, *index().find(words))


def _scan_shard(
    limits: MatchThresholds, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Build an automaton from the leading item rows (null ``digest``) and match the remaining rows against it."""
    item_batches, index = [], None
    for batch in split_text_batches(batches):
        if n_items := batch["digest"].null_count:
            item_batches.append(batch[:n_items])
        if n_items == batch.num_rows:
            continue
        index = index or _ItemIndex(pa.Table.from_batches(item_batches), limits)
        words = _normalize_words(batch["text"][n_items:])
        hit_mask, longest_matches, items = index.find(words)
        firsts, lasts = words.runs(hit_mask)
        text_offsets = words.bounds[words.owner[firsts]]
        yield {
            "digest": batch["digest"][n_items:],
            "longest_match": longest_matches,
            "items": list(map(sorted, items)),
            "word_runs": words.by_text(
                firsts,
                zip(
                    (firsts - text_offsets).tolist(),
                    (lasts + 1 - text_offsets).tolist(),
                ),
            ),
        }


def _merge_shard_matches(texts: pa.Array, notes: pa.Array) -> Columns:
    """Merge per-shard matches into the result ``_scan`` would return with a single automaton over all shards."""
    words, notes = _normalize_words(texts), [
        matches or [] for matches in notes.to_pylist()
    ]
    hit_mask = np.zeros(len(words), bool)
    for text_offset, matches in zip(words.bounds, notes):
        for run in (run for match in matches for run in match["word_runs"]):
            hit_mask[text_offset + run["start"] : text_offset + run["end"]] = True
    longest_matches = [
        max((match["longest_match"] for match in matches), default=0)
        for matches in notes
    ]
    return _build_match_columns(
        texts,
        words,
        hit_mask,
        longest_matches,
        [{item for match in matches for item in match["items"]} for matches in notes],
    )


def _build_match_columns(
    texts: pa.Array,
    words: WordBatch,
    hit_mask: np.ndarray,
    longest_matches: list[int],
    items: list[set[str]],
) -> Columns:
    spans = words.spans(*words.runs(hit_mask))
    return {
        "n_words": words.counts,
        "n_hit": words.count(hit_mask),
        "longest_match": longest_matches,
        "items": list(map(sorted, items)),
        "spans": spans,
        "rest": replace_spans(texts, spans, GAP_MARKER),
    }
