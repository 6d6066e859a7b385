"""Word-level suffix trees, truncated at a small depth and stored as leaf arrays.

A suffix's path is its language followed by its leading words, up to the depth limit or the end of its text segment.
Leaves are the sorted distinct paths, each with a suffix count. The leaves under a node are therefore contiguous, and
a phrase's frequency is the sum of their counts.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trialweave.llm.batches import (
    Columns,
    split_bytes,
    flatten_bytes,
    factorize,
    offsets,
    run_starts,
)
from trialweave.llm.words import WordBatch, byte_class, chain_hashes

# Schema of serialised, front-coded leaves. Each leaf stores its count, its shared and added lengths (one byte each)
# and only the words after the prefix it shares with the previous leaf.
PACKED_FIELDS = "counts binary, shared binary, added binary, words binary"

# These bytes delimit phrases. Words are also delimited by spaces and tabs.
_PHRASE_DELIMITERS = byte_class(rb"[.,;:!?\x0A-\x0D]")
_WORD_BYTES = byte_class(rb"[^.,;:!?\x20\x09-\x0D]")

# Symbol that pads a path past the end of its segment. It decodes to an empty string.
_END = 0


class Paths(NamedTuple):
    """Suffix paths in columnar form: symbol ids per level, the vocabulary (``spellings``) and suffix counts per path.

    Level 0 holds languages, whose names must not contain spaces. The remaining levels hold words.
    """

    levels: Sequence[np.ndarray]
    spellings: pa.Array
    counts: np.ndarray

    @classmethod
    def of_texts(cls, languages: pa.Array, texts: pa.Array, depth: int) -> "Paths":
        """Build a path of up to ``depth`` words starting at each word, lowercasing A-Z. Null texts produce no paths."""
        words = WordBatch(pc.ascii_lower(texts), _WORD_BYTES)
        (word_ids, vocabulary), (language_ids, language_names) = (
            words.numbered(),
            factorize(languages.cast(pa.large_binary())),
        )
        # True where a word is in the same segment as the previous word.
        continues_segment = np.ones(len(words) + depth + 1, bool)
        continues_segment[
            np.searchsorted(words.starts, words.places_of(_PHRASE_DELIMITERS))
        ] = False
        continues_segment[words.bounds] = False
        symbols = np.concatenate([word_ids + 1, np.full(depth, _END, word_ids.dtype)])
        levels = [(language_ids + len(vocabulary) + 1)[words.owner]]
        in_segment = np.ones(len(words), bool)
        for offset in range(depth):
            levels.append(symbols[offset : offset + len(words)] * in_segment)
            in_segment &= continues_segment[offset + 1 : offset + 1 + len(words)]
        return cls(
            levels,
            _concat_vocabularies(vocabulary, language_names),
            np.ones(len(words), np.int64),
        )

    @classmethod
    def unpack(cls, packed: pa.RecordBatch, depth: int) -> "Paths":
        """Deserialise paths from rows produced by ``SuffixTree.pack``. The rows may come from any number of trees."""
        n_shared, n_added = (
            np.frombuffer(flatten_bytes(packed[name])[0], np.uint8)
            for name in ("shared", "added")
        )
        symbol_ids, vocabulary = factorize(
            pc.split_pattern(packed["words"].cast(pa.large_binary()), " ").flatten()
        )
        # Drop the empty token produced by each row's trailing space; it is not part of any path.
        symbol_ids = symbol_ids[symbol_ids != vocabulary.index(b"").as_py()] + 1
        base_offsets = offsets(n_added)[:-1] - n_shared
        lengths = n_shared + n_added
        leaf_indices = np.arange(len(n_added))
        levels = []
        for level in range(depth + 1):
            symbols = np.where(
                level < lengths,
                symbol_ids.take(base_offsets + level, mode="clip"),
                _END,
            )
            levels.append(
                symbols[
                    np.maximum.accumulate(np.where(n_shared <= level, leaf_indices, 0))
                ]
            )
        return cls(
            levels,
            _concat_vocabularies(vocabulary),
            np.frombuffer(flatten_bytes(packed["counts"])[0], np.int64),
        )

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """Yield 64-bit hashes of each path's prefix of 1, 2, ... words. Hashes are deterministic across tasks."""
        vocabulary = self.spellings.to_numpy(zero_copy_only=False)
        symbol_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        hashes = symbol_hashes[self.levels[0]]
        for symbols in self.levels[1:]:
            yield (hashes := chain_hashes(hashes, symbol_hashes[symbols]))


class SuffixTree:
    """Truncated suffix tree built from ``paths``, with one subtree per distinct value in ``groups``.

    ``leaves`` holds the distinct paths and ``groups`` the group of each leaf. ``shared`` is the longest common prefix
    (LCP) array: the number of leading symbols each leaf shares with the previous leaf in its group.
    """

    def __init__(self, paths: Paths, groups: np.ndarray):
        keys = _sort_keys([groups, *paths.levels])
        order = np.argsort(keys)
        starts = np.flatnonzero(run_starts(keys[order]))
        unique_indices = order[starts]
        counts = np.diff(offsets(paths.counts[order])[np.append(starts, len(order))])
        self.leaves = Paths(
            [symbols[unique_indices] for symbols in paths.levels],
            paths.spellings,
            counts,
        )
        self.groups = groups[unique_indices]
        prefix_matches = ~run_starts(self.groups)
        self.shared = np.zeros(len(unique_indices), np.uint8)
        for symbols in self.leaves.levels:
            prefix_matches &= ~run_starts(symbols)
            self.shared += prefix_matches

    def nodes(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first leaf index and total suffix count of each node representing a phrase of ``n_words``."""
        starts = np.flatnonzero(self.shared <= n_words)
        counts = np.diff(
            offsets(self.leaves.counts)[np.append(starts, len(self.shared))]
        )
        is_phrase = self.leaves.levels[n_words][starts] != _END
        return starts[is_phrase], counts[is_phrase]

    def spell(self, leaf_indices: np.ndarray, level: int) -> pa.Array:
        """Decode the symbols at ``level`` for the given leaves."""
        return self.leaves.spellings.take(self.leaves.levels[level][leaf_indices])

    def pack(self) -> Columns:
        """Serialise each subtree to one row of ``group`` and ``PACKED_FIELDS``."""
        symbols = np.stack(self.leaves.levels, axis=1)
        is_added = (symbols != _END) & (
            np.arange(symbols.shape[1], dtype=np.uint8) >= self.shared[:, None]
        )
        n_added = is_added.sum(axis=1, dtype=np.uint8)
        empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        delimited_vocabulary = pc.binary_join_element_wise(
            self.leaves.spellings, empty, space
        )
        words, word_offsets = flatten_bytes(
            delimited_vocabulary.take(symbols[is_added])
        )
        group_starts = np.flatnonzero(run_starts(self.groups))
        group_offsets = np.append(group_starts, len(n_added))
        return {
            "group": self.groups[group_starts],
            "counts": split_bytes(self.leaves.counts, 8 * group_offsets),
            "shared": split_bytes(self.shared, group_offsets),
            "added": split_bytes(n_added, group_offsets),
            "words": split_bytes(words, word_offsets[offsets(n_added)[group_offsets]]),
        }


def _concat_vocabularies(*vocabularies: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array([b""], pa.large_binary()), *vocabularies])


def _sort_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Pack each row into an integer key preserving order and ties. Keys are dense-ranked before they would overflow."""
    keys = np.zeros(len(columns[0]), np.int64)
    n_bits = 0
    for column in columns:
        min_value = int(column.min(initial=np.iinfo(np.int32).max))
        bit_width = (int(column.max(initial=min_value)) - min_value).bit_length()
        if n_bits + bit_width > 63:
            unique_keys, keys = np.unique(keys, return_inverse=True)
            n_bits = len(unique_keys).bit_length()
        keys = keys << bit_width | (column - min_value)
        n_bits = n_bits + bit_width
    return keys
