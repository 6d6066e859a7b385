"""Sets of word shingles inside a task: their MinHash labels and their exact overlaps."""

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trialweave.llm.batches import Columns, bounded_slices, offsets
from trialweave.llm.words import WordBatch, chain_hashes, factorize_rows

# A label is a 64-bit number whose bytes, from the highest down, each stand for one minimum hash.
LABEL_SYMBOLS = 8
SYMBOL_BITS = 8

# Permutations run over this many shingles at a time, which fit a processor's cache.
_CACHED_SHINGLES = 2**16

# Overlaps are counted by multiplying slices of the text-by-shingle matrix that have at most this many cells.
_MATRIX_CELLS = 2**22


def minhash_labels(shingle_words: int, n_labels: int, texts: pa.Array) -> Columns:
    """Each text's ``n_words`` and ``labels``. Two texts agree in a symbol at least as often as they are similar."""
    words = WordBatch(texts)
    starts = words.window_starts(shingle_words, keep_short=True)
    hashes = reduce(
        chain_hashes, words.window_columns(words.hashes(), starts, shingle_words)
    )
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    counts = words.count(starts)
    bounds = offsets(counts[counts > 0])
    # Multiplying by an odd number permutes the 32-bit hashes.
    multipliers = (
        np.frombuffer(
            hashlib.shake_128(b"minhash").digest(4 * LABEL_SYMBOLS * n_labels), "<u4"
        )
        | 1
    )
    minima = np.empty((len(multipliers), len(bounds) - 1), np.uint32)
    for rows in bounded_slices(np.diff(bounds), _CACHED_SHINGLES):
        own = hashes[bounds[rows.start] : bounds[rows.stop]]
        firsts = bounds[rows] - bounds[rows.start]
        permuted = np.empty_like(own)
        for least, multiplier in zip(minima[:, rows], multipliers):
            np.minimum.reduceat(
                np.multiply(own, multiplier, out=permuted), firsts, out=least
            )
    symbols = np.zeros((len(texts), len(multipliers)), np.uint8)
    # A minimum's high bits are mostly zero, so it is scrambled before one byte of it is kept.
    symbols[counts > 0] = minima.T * multipliers >> 32 - SYMBOL_BITS
    labels = pa.FixedSizeListArray.from_arrays(symbols.view("<i8").ravel(), n_labels)
    return {"n_words": words.counts, "labels": labels}


def jaccard_matrix(
    texts: pa.Array, shingle_words: int, left: slice, right: slice
) -> np.ndarray:
    """The similarity of each of the ``left`` texts to each of the ``right``, from their words rather than hashes."""
    shingle, owner = _build_shingle_index(texts, shingle_words)
    sizes = np.bincount(owner, minlength=len(texts))
    # A shingle that only one text has adds to no overlap.
    is_shared = np.bincount(shingle) > 1
    owner = owner[is_shared[shingle]]
    column = (np.cumsum(is_shared) - 1)[shingle[is_shared[shingle]]]
    n_columns = int(is_shared.sum())
    width = max(_MATRIX_CELLS // len(texts), 1)
    common = np.zeros((len(sizes[left]), len(sizes[right])))
    for first in range(0, n_columns, width):
        cells = slice(*np.searchsorted(column, [first, first + width]))
        matrix = np.zeros((len(texts), min(width, n_columns - first)), np.float32)
        matrix[owner[cells], column[cells] - first] = 1
        common += matrix[left] @ matrix[right].T
    return common / (sizes[left, None] + sizes[None, right] - common)


def consensus_similarity(
    texts: pa.Array, shingle_words: int, votes: np.ndarray
) -> np.ndarray:
    """Each text's exact similarity to the set of the shingles that most of the texts marked by ``votes`` have."""
    shingle, owner = _build_shingle_index(texts, shingle_words)
    agreed = 2 * np.bincount(shingle, votes[owner]) > votes.sum()
    common = np.bincount(owner, agreed[shingle], len(texts))
    return common / (np.bincount(owner, minlength=len(texts)) + agreed.sum() - common)


def _build_shingle_index(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Every distinct pair of a shingle's number and a text that has it, in order of shingle."""
    words = WordBatch(texts)
    starts = words.window_starts(shingle_words, keep_short=True)
    ids = factorize_rows(
        words.window_columns(words.numbered()[0] + 1, starts, shingle_words)
    )
    memberships = pc.unique(
        ids.astype(np.int64) * len(texts) + words.owner[starts]
    ).to_numpy()
    return np.divmod(np.sort(memberships), len(texts))
