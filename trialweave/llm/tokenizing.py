"""Encode texts as token ids within Spark tasks, using a vocabulary file from the ``tokenizers`` library."""

import os
import string
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trialweave.llm.batches import (
    bounded_slices,
    split_bytes,
    flatten_bytes,
    factorize,
    offsets,
    cache_per_worker,
)
from trialweave.llm.words import byte_class

# DataFrames store token ids in binary columns as packed little-endian uint32 values.
ID_DTYPE = np.dtype("<u4")

# Larger batches have fewer distinct words to look up per byte of input.
ENCODING_BATCH_BYTES = 2**21

# Limits for the per-worker token id cache: approximate entry count and maximum bytes per word (about 100 MB in total).
_MEMO_WORDS = 600_000
_MEMO_WORD_BYTES = 32

_BREAK = byte_class(rb"[ \n]")
# UTF-8 leading bytes that never start a whitespace character in any script.
_WORD_START_BYTES = byte_class(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
_LETTER = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")

_PROBE = "It's  a\n\nTest \nof, é e\N{COMBINING ACUTE ACCENT} \N{NO-BREAK SPACE}x\t 12 345 !? . the of the in a\n b  "
_PUNCTUATED_PROBE = " ".join(
    f"it{mark}s the{mark}{mark} e{mark}g{mark}" for mark in string.punctuation
)

# Unicode noncharacter used as a separator when tokenizing multiple words in one call.
_SENTINEL = "\uffff"
_CALL_BYTES = 1024


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], "Encoder"]:
    """Broadcast a vocabulary file (a few MB for any corpus size) and return a getter for the per-worker ``Encoder``."""
    return cache_per_worker(
        spark, partial(Encoder, Path(path).read_text(encoding="utf-8"), end_id)
    )


class Encoder:
    """Caching encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` with ``end_id`` appended.

    Most tokenizers never merge across the space before a word, or between a word and its trailing punctuation. Texts
    are split at those boundaries and each distinct word is tokenized once, which is several times faster and keeps
    very long texts cheap. Each split rule is disabled if it changes how the tokenizer encodes an edge-case probe.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = tokenizer_json
        self._fenced = self._load()
        self.dtype = np.dtype(
            "<u2" if max(self._fenced.get_vocab_size() - 1, end_id) < 2**16 else "<u4"
        )
        # The tokenizer extracts added tokens first, so the whitespace preceding one must not be split.
        added_tokens = [
            token.content.encode()
            for token in self._fenced.get_added_tokens_decoder().values()
        ]
        self._openers = _exclude_bytes(
            _WORD_START_BYTES, bytes(token[0] for token in added_tokens)
        )
        self._closers = _exclude_bytes(_PUNCTUATION, b"".join(added_tokens))
        self._fenced.add_special_tokens([_SENTINEL])
        self._end_id = end_id
        self._memo = {}
        self._plain = None
        if self._cuts_change(_PUNCTUATED_PROBE + _PROBE):
            self._closers = bytes(256)
        if self._cuts_change(_PROBE):
            self._openers = bytes(256)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, in the narrowest dtype that fits, and text offsets. Nulls count as empty."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = self._word_bounds(data, text_offsets)
        word_ids, vocabulary = factorize(split_bytes(data, word_offsets))
        packed, packed_offsets = flatten_bytes(
            self._look_up(vocabulary.to_numpy(zero_copy_only=False)).take(word_ids)
        )
        token_offsets = (
            packed_offsets[np.searchsorted(word_offsets, text_offsets)]
            // self.dtype.itemsize
        )
        return np.insert(
            np.frombuffer(packed, self.dtype), token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _word_bounds(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        tables = (_BREAK, self._openers, _LETTER, self._closers)
        is_break, is_word_start, is_letter, is_punctuation = (
            np.frombuffer(data.translate(table), bool) for table in tables
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_break[:-1] & is_word_start[1:]
        # Ignore the lookahead at each text's last byte, since the following byte belongs to the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _cuts_change(self, text: str) -> bool:
        split_ids, _ = self.encode(pa.array([text]))
        return (
            split_ids[:-1].tolist()
            != self._fenced.encode(text, add_special_tokens=False).ids
        )

    def _look_up(self, words: Sequence[bytes]) -> pa.Array:
        """Return the packed token ids of each word, tokenizing only cache misses."""
        if len(self._memo) > _MEMO_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._memo = dict(islice(self._memo.items(), _MEMO_WORDS // 2))
        packed = list(map(self._memo.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses, self._tokenize([words[i].decode() for i in cache_misses])
        ):
            packed[i] = ids
            if len(words[i]) <= _MEMO_WORD_BYTES:
                self._memo[words[i]] = ids
        return pa.array(packed, pa.large_binary())

    def _tokenize(self, words: list[str]) -> Sequence[bytes]:
        sentinel_id = self._fenced.token_to_id(_SENTINEL)
        chunks = bounded_slices(
            np.fromiter(map(len, words), np.int64, len(words)), _CALL_BYTES
        )
        ids = np.fromiter(
            chain.from_iterable(
                self._fenced_ids(words[chunk], sentinel_id) for chunk in chunks
            ),
            np.uint32,
        )
        token_counts = np.diff(np.flatnonzero(ids == sentinel_id), prepend=-1) - 1
        packed = split_bytes(
            ids[ids != sentinel_id].astype(self.dtype),
            offsets(token_counts) * self.dtype.itemsize,
        )
        return packed.to_numpy(zero_copy_only=False)

    def _fenced_ids(self, words: list[str], sentinel_id: int) -> list[int]:
        """Return a flat list of token ids with ``sentinel_id`` after each word."""
        joined = _SENTINEL.join(words) + _SENTINEL
        if joined.count(_SENTINEL) == len(words):
            return self._fenced.encode_batch_fast([joined], add_special_tokens=False)[
                0
            ].ids
        self._plain = self._plain or self._load()
        encodings = self._plain.encode_batch_fast(words, add_special_tokens=False)
        return [
            token for encoding in encodings for token in (*encoding.ids, sentinel_id)
        ]

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _exclude_bytes(table: bytes, excluded: bytes) -> bytes:
    """Return a copy of a ``byte_class`` lookup table with the ``excluded`` bytes unset."""
    return bytes(allowed and byte not in excluded for byte, allowed in enumerate(table))
