"""Vectorized word tokenization and sliding windows over batches of texts, backed by flat arrays."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from trialweave.llm.batches import (
    split_bytes,
    flatten_bytes,
    factorize,
    offsets,
    concat_ranges,
)

Span = tuple[int, int]
SPANS_TYPE = "array<struct<start: long, end: long>>"

# Odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
CONTINUATION = byte_class(rb"[\x80-\xBF]")


class WordBatch:
    """A batch of texts tokenized into words (maximal runs of ``alphabet`` bytes). Null texts have no words.

    ``starts`` and ``ends`` hold each word's byte offsets in ``data``, and ``owner`` holds the index of its text.
    Words are indexed across the whole batch: text ``i`` has ``counts[i]`` words, starting at index ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = NOT_SPACE):
        self.data, self._byte_bounds = flatten_bytes(texts)
        self._inside = self._mask(alphabet)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self._byte_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self._byte_bounds)
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their IDs and the batch vocabulary as binary values."""
        return factorize(split_bytes(self._letters(), offsets(self.ends - self.starts)))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        ids, vocabulary = self.numbered()
        unique_words = vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[ids]

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words joined and surrounded by single spaces, along with the offsets of those spaces."""
        space_offsets = offsets(self.ends - self.starts + 1)
        buffer = np.zeros(space_offsets[-1] + 1, np.uint8)
        buffer[space_offsets] = ord(" ")
        buffer[buffer == 0] = self._letters()
        return buffer.tobytes(), space_offsets

    def window_starts(self, size: int, keep_short: bool = False) -> np.ndarray:
        """Return the start index of each ``size``-word window. With ``keep_short``, a shorter text is one window."""
        return concat_ranges(
            self.bounds[:-1],
            np.maximum(
                self.counts - size + 1, np.minimum(self.counts, int(keep_short))
            ),
        )

    def window_columns(
        self, values: np.ndarray, starts: np.ndarray, size: int
    ) -> Iterator[np.ndarray]:
        """Yield one array of word ``values`` per window position, zero-padded past the end of each text."""
        n_remaining = self.bounds[self.owner[starts] + 1] - starts
        return (
            values.take(starts + position, mode="clip") * (position < n_remaining)
            for position in range(size)
        )

    def covered(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return a mask of the words covered by at least one of the given windows."""
        coverage_deltas = np.bincount(starts, minlength=len(self) + 1) - np.bincount(
            starts + sizes, minlength=len(self) + 1
        )
        return np.cumsum(coverage_deltas[:-1]) > 0

    def count(self, selected: np.ndarray) -> np.ndarray:
        """Count the ``selected`` words in each text. Accepts a boolean mask or word indices."""
        return np.bincount(self.owner[selected], minlength=len(self.counts))

    def places_of(self, table: bytes) -> np.ndarray:
        """Return the offsets in ``data`` of the bytes matching a ``byte_class`` table."""
        return np.flatnonzero(self._mask(table))

    def count_bytes(self, table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a ``byte_class`` table."""
        return np.diff(np.searchsorted(self.places_of(table), self._byte_bounds))

    def runs(self, selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word indices of each maximal run of ``selected`` words within a text."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = selected[1:] & selected[:-1]
        continues_run[self.bounds] = False
        return np.flatnonzero(selected & ~continues_run[:-1]), np.flatnonzero(
            selected & ~continues_run[1:]
        )

    def spans(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> list[list[Span]]:
        """Convert runs of words to end-exclusive code point spans, grouped by text."""
        continuation_offsets = np.flatnonzero(self._mask(CONTINUATION))
        byte_offsets = np.stack(
            [
                self._byte_bounds[self.owner[first_indices]],
                self.starts[first_indices],
                self.ends[last_indices],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return self.by_text(
            first_indices,
            zip((starts - text_starts).tolist(), (ends - text_starts).tolist()),
        )

    def by_text(self, selected: np.ndarray, values: Iterable) -> list[list]:
        """Group ``values`` by text. Expects one value per ``selected`` word."""
        grouped = defaultdict(list)
        for text_index, value in zip(self.owner[selected].tolist(), values):
            grouped[text_index].append(value)
        return [grouped[text_index] for text_index in range(len(self.counts))]

    def _mask(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(table), bool)

    def _letters(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)[self._inside]


def factorize_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Assign an ID to each row of the int32 ``columns``. Rows share an ID if and only if they are equal."""
    rows = np.stack([column.astype(np.int32, copy=False) for column in columns], axis=1)
    return factorize(
        pa.Array.from_buffers(
            pa.binary(4 * rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
        )
    )[0]


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into a single 64-bit hash."""
    mixed = first * _GOLDEN + second
    mixed ^= mixed >> np.uint64(31)
    mixed *= _SCRAMBLE
    return mixed


def sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    size: int,
) -> np.ndarray:
    """Reduce each window of ``size`` values with ``combine`` in O(log size) steps. Merged spans may overlap."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def replace_spans(
    texts: pa.Array, spans: Iterable[Iterable[Span]], marker: str
) -> list[str | None]:
    """Replace each text's spans, which may overlap, with ``marker``. Texts without spans map to None."""

    def replace_in_text(text: str, text_spans: list[Span]) -> str:
        parts, cursor = [], 0
        for start, end in text_spans:
            if start >= cursor:
                parts += [text[cursor:start], marker]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    return [
        replace_in_text(texts[row].as_py(), text_spans) if text_spans else None
        for row, text_spans in enumerate(map(sorted, spans))
    ]
