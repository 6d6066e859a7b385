"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. A trigram *binds* its three letters: each vector is rotated
by its position and the results are multiplied. A text *bundles* (sums) its trigram vectors, and a language's
prototype bundles all its texts. The predicted language is the one whose prototype has the highest cosine similarity.
"""

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.llm.batches import (
    Columns,
    map_tasks,
    factorize,
    cache_per_worker,
    run_starts,
    split_text_batches,
    make_text_udf,
)

DIMENSIONS = 4096
UNDETERMINED = "und"

# The cosine similarity of unrelated vectors has mean 0 and standard deviation 1 / sqrt(DIMENSIONS), about 0.016.
MIN_SCORE = 0.1

# Prototypes are broadcast and take 32 MB at this limit.
MAX_LANGUAGES = 1000

_CODE_BITS = 21
_SPACE = ord(" ")

# Maximum block dimensions for multiplying trigram counts by trigram vectors.
_BLOCK_TEXTS = 512
_BLOCK_TRIGRAMS = 2048

# Cost per trigram column and per cell of that matrix product, in units of one vector addition.
_COLUMN_COST, _CELL_COST = 4, 0.125


class Prototypes(NamedTuple):
    """Languages in alphabetical order, with one unit-length row vector per language."""

    languages: list[str]
    vectors: np.ndarray


def learn_prototypes(
    labelled_docs: DataFrame,
    dimensions: int = DIMENSIONS,
    max_languages: int = MAX_LANGUAGES,
) -> Prototypes:
    """Build one prototype per ``lang`` from the full ``text`` of every row in ``labelled_docs``.

    Each task pre-aggregates its rows, so a language that dominates the corpus does not skew the shuffle.
    Duplicate rows are counted each time. Rows with no language or no letters are ignored, and empty input gives no
    prototypes. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    if dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8")
    examples = labelled_docs.select("lang", "text").dropna()
    partial_sums = map_tasks(
        examples,
        partial(_sum_vectors_by_language, dimensions),
        "lang string, axis int, total long",
    )
    totals = partial_sums.groupBy("lang", "axis").agg(F.sum("total").alias("total"))
    vector = F.sort_array(F.collect_list(F.struct("axis", "total")))["total"]
    prototype_rows = sorted(totals.groupBy("lang").agg(vector).take(max_languages + 1))
    if len(prototype_rows) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    vectors = np.array([vector for _, vector in prototype_rows], float).reshape(
        -1, dimensions
    )
    return Prototypes([lang for lang, _ in prototype_rows], _normalize_rows(vectors))


def predict_language(
    spark: SparkSession,
    text: Column | str,
    prototypes: Prototypes,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``accepted`` for the full text.

    A text is accepted if its score is at least ``min_score``. Null texts and texts without letters are rejected as
    ``und`` with score 0. Ties are broken alphabetically. With no prototypes, every text is ``und``, and texts with
    letters are accepted because there is no basis for rejecting them.
    """
    predict = partial(_predict, cache_per_worker(spark, lambda: prototypes), min_score)
    return make_text_udf(predict, "lang_pred string, score double, accepted boolean")(
        text
    )


def identify_languages(
    docs: DataFrame, prototypes: Prototypes, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id`` and the ``predict_language`` fields per row, without a shuffle. Other columns are ignored."""
    prediction = predict_language(docs.sparkSession, "text", prototypes, min_score)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def keep_known_languages(
    docs: DataFrame, prototypes: Prototypes, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``predict_language`` accepts, with all columns unchanged."""
    return docs.filter(
        predict_language(docs.sparkSession, "text", prototypes, min_score)["accepted"]
    )


def _sum_vectors_by_language(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros(dimensions, np.int64))
    for batch in split_text_batches(batches):
        lang_ids, languages = factorize(batch["lang"])
        text_ids, trigrams = _extract_trigrams(batch["text"])
        for lang, vector_sum in zip(
            languages.to_pylist(),
            _sum_trigram_vectors(
                lang_ids[text_ids], trigrams, len(languages), dimensions
            ),
        ):
            totals[lang] += vector_sum.astype(np.int64)
    for lang, total in totals.items():
        if total.any():
            yield {
                "lang": [lang] * dimensions,
                "axis": np.arange(dimensions),
                "total": total,
            }


def _predict(
    prototypes: Callable[[], Prototypes], min_score: float, texts: pa.Array
) -> Columns:
    languages, vectors = prototypes()
    similarities = np.zeros((len(texts), len(languages)))
    has_letters = np.zeros(len(texts), bool)
    for start in range(0, len(texts), _BLOCK_TEXTS):
        block = texts[start : start + _BLOCK_TEXTS]
        text_ids, trigrams = _extract_trigrams(block)
        has_letters[start + text_ids] = True
        profiles = _sum_trigram_vectors(
            text_ids, trigrams, len(block), vectors.shape[1]
        )
        similarities[start : start + len(block)] = _normalize_rows(profiles) @ vectors.T
    score = np.minimum(similarities.max(axis=1, initial=0), 1).round(9)
    if not languages:
        return {
            "lang_pred": [UNDETERMINED] * len(texts),
            "score": score,
            "accepted": has_letters,
        }
    lang_ids = np.where(
        has_letters, similarities.round(9).argmax(axis=1), len(languages)
    )
    predictions = pa.array([*languages, UNDETERMINED]).take(lang_ids)
    return {
        "lang_pred": predictions,
        "score": score,
        "accepted": has_letters & (score >= min_score),
    }


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and packed code points of each trigram, skipping texts without letters.

    Letters are lower-cased and keep their combining marks. Texts are padded with a space at both ends, and each run
    of other characters collapses to a single space.
    """
    padded = [
        f" {text.lower()} " if text and any(map(str.isalpha, text)) else ""
        for text in texts.to_pylist()
    ]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    translation_table = np.full(codes.max(initial=0) + 1, _SPACE, np.int64)
    letters = [
        code
        for code in np.flatnonzero(np.bincount(codes))
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    translation_table[letters] = letters
    codes, text_ids = translation_table[codes], np.repeat(
        np.arange(len(padded), dtype=np.int32), list(map(len, padded))
    )
    keep_mask = codes != _SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1] | (text_ids[1:] != text_ids[:-1])
    keep_mask[:1] = True
    codes, text_ids = codes[keep_mask], text_ids[keep_mask]
    is_same_text = text_ids[:-2] == text_ids[2:]
    return (
        text_ids[2:][is_same_text],
        (codes[:-2] << 2 * _CODE_BITS | codes[1:-1] << _CODE_BITS | codes[2:])[
            is_same_text
        ],
    )


def _sum_trigram_vectors(
    group_ids: np.ndarray, trigrams: np.ndarray, n_groups: int, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors of each group.

    Common trigrams are counted and summed with a matrix product. Rare trigrams, the vast majority in a large alphabet,
    would make that matrix sparse, so they are added per occurrence instead. Both paths give the same sum.
    """
    trigram_ids, unique_trigrams = factorize(pa.array(trigrams))
    encode = _make_trigram_encoder(unique_trigrams.to_numpy(), dimensions)
    is_common = np.bincount(trigram_ids) > _COLUMN_COST + _CELL_COST * n_groups
    n_negative = np.zeros((n_groups, dimensions))

    rare_positions = np.flatnonzero(~is_common[trigram_ids])
    starts = np.flatnonzero(
        run_starts(
            group_ids[rare_positions],
            np.arange(len(rare_positions)) // np.iinfo(np.uint8).max,
        )
    )
    for run in np.split(rare_positions, starts)[1:]:
        n_negative[group_ids[run[0]]] += encode(trigram_ids[run]).sum(
            axis=0, dtype=np.uint8
        )

    common_ids = np.flatnonzero(is_common)
    for start in range(0, len(common_ids), _BLOCK_TRIGRAMS):
        block = common_ids[start : start + _BLOCK_TRIGRAMS]
        # Trigrams outside the block map to column 0, which is discarded.
        column_indices = np.zeros(len(unique_trigrams), np.int32)
        width = len(block) + 1
        column_indices[block] = np.arange(1, width)
        counts = np.bincount(
            group_ids * width + column_indices[trigram_ids], minlength=n_groups * width
        ).reshape(n_groups, width)
        n_negative += counts[:, 1:].astype(np.float32) @ encode(block).astype(
            np.float32
        )
    return np.bincount(group_ids, minlength=n_groups)[:, None] - 2 * n_negative


def _make_trigram_encoder(
    trigrams: np.ndarray, dimensions: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps indices into ``trigrams`` to bit vectors, encoding -1 as 1 and +1 as 0.

    In this encoding, element-wise multiplication is XOR.
    """
    codes = np.stack(
        [trigrams >> position * _CODE_BITS & 2**_CODE_BITS - 1 for position in range(3)]
    )
    alphabet, letter_ids = np.unique(codes, return_inverse=True)
    letter_ids = letter_ids.reshape(codes.shape)
    # Derive each pseudorandom vector from the letter's hash, so all tasks agree without sharing a lookup table.
    hash_bytes = b"".join(
        hashlib.shake_128(chr(code).encode()).digest(dimensions // 8)
        for code in alphabet
    )
    vectors = np.frombuffer(hash_bytes, np.uint8).reshape(
        len(alphabet), dimensions // 8
    )
    last, middle, first = (np.roll(vectors, position, axis=1) for position in range(3))

    def encode(indices: np.ndarray) -> np.ndarray:
        selected_ids = letter_ids[:, indices]
        return np.unpackbits(
            last[selected_ids[0]] ^ middle[selected_ids[1]] ^ first[selected_ids[2]],
            axis=1,
        )

    return encode


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
