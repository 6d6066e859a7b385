"""Corpus-wide removal of duplicate passages using sharded Aho-Corasick automata.

A corpus has too many duplicate phrases for one automaton, and too many documents to scan against every shard.
Each shard is therefore built for a single batch of documents, from the phrases that batch may contain:

1. **Filter.** A window's *anchor* (minimizer) is the minimum hash of its shorter n-grams. Identical windows have the
   same anchor and adjacent windows usually share one, so counting anchors rules out most text with 1/12 of the rows.
2. **Link.** Candidate windows are grouped by fingerprint, and the occurrences in each group are linked in a ring.
3. **Build.** Each occurrence emits its words as a search phrase for the next document in the ring.
4. **Match.** Every document is scanned with its batch's automaton, and only exact matches are removed.

An occurrence emits and receives at most two phrases, however frequent its passage is. Keys duplicated within a
batch are resolved locally, so even a key present in every document sends only one row per batch to its reducer.
Exact duplicate documents are detected by digest: each supplies its own phrases, and only one is linked into the rings.
"""

from functools import partial
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialweave.llm.batches import (
    Columns,
    bounded_slices,
    map_texts,
    concat_ranges,
    run_starts,
    make_text_udf,
)
from trialweave.llm.words import (
    SPANS_TYPE,
    WordBatch,
    chain_hashes,
    replace_spans,
    sliding_reduce,
)
from trialweave.operators.skew import skew_join
from trialweave.workspace import materialize

WINDOW_WORDS = 35

# An automaton uses about 70 bytes of memory per byte of phrase text.
SHARD_BYTES = 2**19

_HASHING_BATCH_BYTES = 2**21
_REHASH_BATCH_SIZE = 10_000

# Minimum count and maximum number of hot rows (same id and text), which are handled separately to avoid skew.
_HOT_REPEATS, _N_HOT_ROWS = 1000, 10_000


def remove_repeats(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs elsewhere, in the same document or another.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first. Each
    output row has ``doc_id``, the remaining ``text`` with its original spacing, ``n_words``, ``n_removed``, and the
    removed ``spans`` as end-exclusive code point offsets into the input. Each automaton holds at most ``shard_bytes``
    of phrases.

    Texts that are null, empty or shorter than a window are unchanged. Duplicate rows match each other, so their text
    is removed. Ids may be null or non-unique. Other columns are ignored, and empty input returns no rows.
    """
    keyed, digests = _assign_doc_keys(docs)
    duplicates = _find_exact_duplicates(digests)
    hot_keys = _find_hot_doc_keys(digests)
    is_hot = F.col("doc").isin(hot_keys)
    deskewed = (
        keyed.filter(~is_hot).union(materialize(keyed.filter(is_hot).distinct()))
        if hot_keys
        else keyed
    )
    # All four steps reuse this shuffle. Sorting within partitions keeps batches deterministic across task retries.
    corpus = deskewed.repartition("doc")

    def join_corpus(annotations: DataFrame, how: str = "inner") -> DataFrame:
        return corpus.join(annotations.hint("merge"), "doc", how)

    def map_batches(func, rows: DataFrame, schema: str) -> DataFrame:
        return map_texts(
            rows.sortWithinPartitions("doc"),
            partial(func, window_words),
            schema,
            _HASHING_BATCH_BYTES,
        )

    canonical_docs = join_corpus(duplicates, "left").filter("is_first IS NOT FALSE")
    anchor_spans = map_batches(
        _compute_anchor_spans,
        canonical_docs,
        "key long, doc long, start int, n_windows int, recurs boolean",
    )
    candidates = join_corpus(_find_candidate_spans(anchor_spans))
    windows = map_batches(
        _fingerprint_windows,
        candidates,
        "key long, doc long, start int, reader long, shift int",
    )
    phrases = map_batches(
        _emit_linked_phrases,
        join_corpus(_link_duplicate_windows(windows)),
        "doc long, phrase binary",
    )
    # As in the other steps, each collected list is bounded by the length of one document.
    phrases_by_doc = phrases.groupBy("doc").agg(
        F.collect_list("phrase").alias("phrases")
    )
    schema = f"rest string, n_words long, n_removed long, spans {SPANS_TYPE}"
    removal_udf = make_text_udf(
        partial(_remove_repeats_batch, window_words, shard_bytes), schema, shard_bytes
    )
    annotated = join_corpus(duplicates, "left").join(
        phrases_by_doc.hint("merge"), "doc", "left"
    )
    if hot_keys:
        # Exact duplicates supply their own phrases, so hot rows can be processed without a shuffle.
        hot_rows = keyed.filter(is_hot).withColumn("is_first", F.lit(False))
        annotated = annotated.filter(~is_hot).unionByName(
            hot_rows, allowMissingColumns=True
        )
    cleaned = annotated.withColumn(
        "found", removal_udf("text", "phrases", F.col("is_first").isNotNull())
    )
    remaining_text = F.coalesce("found.rest", "text").alias("text")
    return cleaned.select(
        "doc_id", remaining_text, "found.n_words", "found.n_removed", "found.spans"
    )


def _row_hash(attempt: int) -> Column:
    return F.xxhash64("doc_id", "text", F.lit(attempt))


def _assign_doc_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a collision-free ``doc`` key, and the row ``count`` per ``doc`` and text ``digest``.

    Tens of billions of rows produce dozens of 64-bit hash collisions, so colliding keys are detected and rehashed.
    """
    key = _row_hash(0)
    for attempt in count(1):
        keyed = docs.select(key.alias("doc"), "doc_id", "text")
        digests = materialize(
            keyed.groupBy(F.unhex(F.sha2("text", 256)).alias("digest"), "doc").count()
        )
        collisions = (
            digests.groupBy("doc")
            .agg(F.count("*").alias("n"))
            .filter("n > 1")
            .take(_REHASH_BATCH_SIZE)
        )
        if not collisions:
            return keyed, digests
        key = F.when(
            key.isin([row.doc for row in collisions]), _row_hash(attempt)
        ).otherwise(key)


def _find_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Return each ``doc`` whose full text occurs in another row, with ``is_first`` marking the lowest key per text."""
    dup_digests = (
        rows.groupBy("digest")
        .agg(F.sum("count").alias("n"), F.min("doc").alias("first"))
        .filter("n > 1")
    )
    is_first = (F.col("doc") == F.col("first")).alias("is_first")
    return materialize(skew_join(rows, dup_digests, "digest").select("doc", is_first))


def _find_hot_doc_keys(rows: DataFrame) -> list[int]:
    hot_rows = rows.filter(F.col("count") >= _HOT_REPEATS).orderBy(
        F.desc("count"), "doc"
    )
    return [doc for (doc,) in hot_rows.select("doc").take(_N_HOT_ROWS)]


def _find_candidate_spans(anchor_spans: DataFrame) -> DataFrame:
    """Collect each document's spans of windows whose anchor also occurs elsewhere into ``suspects``."""
    flagged = anchor_spans.withColumn(
        "shared", F.count("*").over(Window.partitionBy("key")) > 1
    )
    candidates = F.collect_set(F.struct("start", "n_windows")).alias("suspects")
    return (
        flagged.filter(F.col("recurs") | F.col("shared")).groupBy("doc").agg(candidates)
    )


def _link_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Collect per-document ``links`` from each duplicate window to its next occurrence.

    ``reader`` is the target document, and ``shift`` is the target's word offset minus the source's.
    """
    ring = Window.partitionBy("key").orderBy("doc", "start")
    full_ring = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    next_doc = F.coalesce(F.lead("doc").over(ring), F.first("doc").over(full_ring))
    next_start = F.coalesce(
        F.lead("start").over(ring), F.first("start").over(full_ring)
    )
    linked = windows.select(
        "doc",
        "start",
        F.coalesce("reader", F.when(F.count("*").over(full_ring) > 1, next_doc)).alias(
            "reader"
        ),
        F.coalesce("shift", next_start - F.col("start")).alias("shift"),
    )
    links = F.collect_list(F.struct("start", "reader", "shift")).alias("links")
    return linked.filter(F.col("reader").isNotNull()).groupBy("doc").agg(links)


def _compute_anchor_spans(size: int, batch: pa.RecordBatch) -> Columns:
    """Return the spans of consecutive windows that share the same anchor occurrence."""
    words = WordBatch(batch["text"])
    anchor_words = (size + 2) // 3
    ngram_hashes = sliding_reduce(chain_hashes, words.hashes(), anchor_words)
    starts = words.window_starts(size)
    anchors = sliding_reduce(np.minimum, ngram_hashes, size - anchor_words + 1)[starts]
    is_span_start = run_starts(anchors, words.owner[starts])
    # If a window starts with its anchor, the same hash in the next window is a separate occurrence.
    is_span_start[1:] |= (ngram_hashes[starts] == anchors)[:-1]
    anchors = anchors[is_span_start]
    locations = _locate_words(batch, words, starts[is_span_start])
    successor, is_first = _link_rows_cyclically(anchors)
    return {
        **locations,
        "key": np.where(is_first, anchors.view(np.int64), _make_salted_keys(locations)),
        "n_windows": np.diff(np.flatnonzero(is_span_start), append=len(starts)),
        "recurs": successor != np.arange(len(anchors)),
    }


def _fingerprint_windows(size: int, batch: pa.RecordBatch) -> Columns:
    """Return each candidate window's first occurrence keyed by fingerprint, then links for in-batch duplicates."""
    words = WordBatch(batch["text"])
    span_starts, candidates = _flatten_struct_lists(words, batch["suspects"])
    starts = np.sort(concat_ranges(span_starts, candidates["n_windows"]))
    fingerprints = sliding_reduce(chain_hashes, words.hashes(), size)[starts]
    locations = _locate_words(batch, words, starts)
    successor, is_first = _link_rows_cyclically(fingerprints)
    target_doc = locations["doc"][successor]
    shift = locations["start"][successor] - locations["start"]
    linked = np.flatnonzero(successor != np.arange(len(starts)))
    linked = linked[
        _select_covering_windows(
            words, size, starts[linked], target_doc[linked], shift[linked]
        )
    ]
    rows = np.concatenate([np.flatnonzero(is_first), linked])
    is_unresolved = np.arange(len(rows)) < is_first.sum()
    return {
        **{name: values[rows] for name, values in locations.items()},
        "key": np.where(
            is_unresolved,
            fingerprints.view(np.int64)[rows],
            _make_salted_keys(locations)[rows],
        ),
        "reader": pa.array(target_doc[rows], mask=is_unresolved),
        "shift": pa.array(shift[rows], mask=is_unresolved),
    }


def _emit_linked_phrases(size: int, batch: pa.RecordBatch) -> Columns:
    """Emit the phrases for a covering subset of the linked windows, keyed by target document."""
    words = WordBatch(batch["text"])
    starts, links = _flatten_struct_lists(words, batch["links"])
    selected = _select_covering_windows(
        words, size, starts, links["reader"], links["shift"]
    )
    return {
        "doc": links["reader"][selected],
        "phrase": _extract_padded_windows(*words.spaced(), starts[selected], size),
    }


def _extract_padded_windows(
    buffer: bytes, spaces: np.ndarray, starts: np.ndarray, size: int
) -> list[bytes]:
    """Slice windows from ``WordBatch.spaced``, including the surrounding spaces so that only whole words match."""
    return [
        buffer[left : right + 1]
        for left, right in zip(spaces[starts].tolist(), spaces[starts + size].tolist())
    ]


def _remove_repeats_batch(
    size: int, shard_bytes: int, texts: pa.Array, expected: pa.Array, is_copy: pa.Array
) -> Columns:
    words = WordBatch(texts)
    buffer, spaces = words.spaced()
    dup_starts = words.window_starts(size)
    dup_starts = dup_starts[
        is_copy.to_numpy(zero_copy_only=False)[words.owner[dup_starts]]
    ]
    dup_phrases = _extract_padded_windows(
        buffer,
        spaces,
        dup_starts[_select_covering_windows(words, size, dup_starts)],
        size,
    )
    phrases = list(dict.fromkeys([*dup_phrases, *expected.flatten().to_pylist()]))
    # latin1 maps each byte to one character, so match positions are byte offsets into the buffer.
    haystack, ends = buffer.decode("latin1"), []
    for shard in bounded_slices(list(map(len, phrases)), shard_bytes):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in phrases[shard]:
            automaton.add_word(phrase.decode("latin1"))
        automaton.make_automaton()
        ends += [end for end, _ in automaton.iter(haystack)]
    starts = np.searchsorted(spaces, np.array(ends, np.int64)) - size
    removed = words.covered(
        starts[words.owner[starts] == words.owner[starts + size - 1]], size
    )
    spans = words.spans(*words.runs(removed))
    remaining_text = replace_spans(texts, spans, "")
    return {
        "rest": remaining_text,
        "n_words": words.counts,
        "n_removed": words.count(removed),
        "spans": spans,
    }


def _link_rows_cyclically(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's successor with the same key (wrapping around), and a first-occurrence mask."""
    order = np.argsort(keys, kind="stable")
    is_group_start = run_starts(keys[order])
    next_rows = np.roll(order, -1)
    next_rows[np.roll(is_group_start, -1)] = order[is_group_start]
    successor = np.empty_like(order)
    is_first = np.empty_like(is_group_start)
    successor[order], is_first[order] = next_rows, is_group_start
    return successor, is_first


def _select_covering_windows(
    words: WordBatch, size: int, starts: np.ndarray, *links: np.ndarray
) -> np.ndarray:
    """Return the indices of every ``size``-th and the last window in each consecutive run with equal ``links``."""
    order = np.lexsort((starts, *links))
    rank = np.arange(len(order))
    is_run_start = run_starts(
        *(link[order] for link in links),
        starts[order] - rank,
        words.owner[starts[order]],
    )
    offset_in_run = rank - np.maximum.accumulate(rank * is_run_start)
    return order[(offset_in_run % size == 0) | np.roll(is_run_start, -1)]


def _locate_words(
    batch: pa.RecordBatch, words: WordBatch, starts: np.ndarray
) -> dict[str, np.ndarray]:
    """Map the batch-level word indices in ``starts`` to a ``doc`` key and a document-relative ``start``."""
    text_indices = words.owner[starts]
    return {
        "doc": batch["doc"].to_numpy()[text_indices],
        "start": starts - words.bounds[text_indices],
    }


def _flatten_struct_lists(
    words: WordBatch, lists: pa.Array
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten per-document struct lists, returning each ``start`` as a batch-level word index and all fields by name."""
    entries = lists.flatten()
    fields = {
        field.name: values.to_numpy()
        for field, values in zip(entries.type, entries.flatten())
    }
    return (
        words.bounds[pc.list_parent_indices(lists).to_numpy()] + fields["start"],
        fields,
    )


def _make_salted_keys(locations: dict[str, np.ndarray]) -> np.ndarray:
    """Return salted keys that evenly distribute locally resolved rows, which do not need to be co-located."""
    return chain_hashes(
        locations["doc"].view(np.uint64), locations["start"].view(np.uint64)
    ).view(np.int64)
