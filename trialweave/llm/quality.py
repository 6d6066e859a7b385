"""Quality filtering with interpretable rules learned from labelled documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialweave.llm.batches import Columns, factorize, make_text_udf
from trialweave.llm.decision_lists import Rule, first_match, learn_rules
from trialweave.llm.words import CONTINUATION, WordBatch, byte_class, factorize_rows
from trialweave.workspace import materialize

# Base checks: regardless of labels, a document fails if it has too few words or too many in repeated windows.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

MAX_EXAMPLES = 200_000

_COUNTED_BYTES = {
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_stops": byte_class(rb"[.,;:!?]"),
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_BYTES,
)

# Ratio features that rules can use in addition to the word count, as name -> (numerator, denominator).
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_share": ("n_stops", "word_chars"),
}


def assess_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Compute text statistics, learn rules from the documents in ``labels``, and apply them to all documents.

    Texts are read once. See ``compute_text_statistics``, ``learn_quality_rules`` and ``apply_quality_rules`` for the
    output columns and edge cases.
    """
    statistics = materialize(compute_text_statistics(docs))
    return apply_quality_rules(
        statistics, learn_quality_rules(statistics, labels, max_examples)
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the full-text ``STATISTICS`` for every row, including duplicates and null ids.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, and ``n_repeat_words`` counts words
    in a three-word window that occurs more than once in the text. Lines are split on LF and blank ones are skipped;
    ``n_dup_lines`` counts duplicates of an earlier line. Null or empty text yields zeros. Other columns are ignored.
    """
    stats_udf = make_text_udf(
        _compute_batch_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    return docs.select("doc_id", stats_udf("text").alias("counts")).select(
        "doc_id", "counts.*"
    )


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules that identify documents whose ``quality`` is 0 in ``labels``, joined on ``doc_id``.

    Rules are fitted on at most ``max_examples`` labelled rows, sampled by id hash. Rows that fail the base checks are
    excluded because they are rejected anyway. Null labels and null ids are ignored, and a document with multiple
    labels takes the highest. Returns no rules unless there are both good and bad examples.
    """
    doc_labels = (
        labels.dropna(subset="quality")
        .groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("is_bad"))
    )
    features = _build_feature_columns()
    labelled = (
        statistics.filter(~_fails_base_checks())
        .join(doc_labels, "doc_id")
        .select(
            (F.xxhash64("doc_id") / 2.0**64 + 0.5).alias("draw"),
            "is_bad",
            *(value.alias(name) for name, value in features.items()),
        )
    )
    examples = materialize(labelled)
    # Downsample first so that each task does not send its own ``max_examples`` rows to the global limit.
    downsampled = examples.filter(
        F.col("draw") <= 2 * max_examples / max(examples.count(), 1)
    )
    sample = downsampled.orderBy(*examples.columns).limit(max_examples).toArrow()
    return learn_rules(
        {name: sample[name].to_numpy() for name in features},
        sample["is_bad"].to_numpy(),
    )


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed`` (too short or repetitive), the first matching ``rule``, and ``kept`` (neither applies)."""
    flagged = statistics.withColumns(
        {
            "base_failed": _fails_base_checks(),
            "rule": first_match(rules, _build_feature_columns()),
        }
    )
    return flagged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def _fails_base_checks() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _build_feature_columns() -> dict[str, Column]:
    ratios = {
        name: F.col(numer) / F.greatest(denom, F.lit(1))
        for name, (numer, denom) in _RATIOS.items()
    }
    return {"n_words": F.col("n_words").cast("double"), **ratios}


def _compute_batch_statistics(texts: pa.Array) -> Columns:
    words = WordBatch(texts)
    word_ids, _ = words.numbered()
    starts = words.window_starts(REPEAT_WINDOW)
    window_ids = factorize_rows(
        [
            words.owner[starts],
            *(word_ids[starts + offset] for offset in range(REPEAT_WINDOW)),
        ]
    )
    word_bytes = np.bincount(words.owner, words.ends - words.starts, len(texts)).astype(
        np.int64
    )
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - words.count_bytes(CONTINUATION),
        "n_distinct_words": _count_distinct(words.owner, word_ids, len(texts)),
        "n_repeat_words": words.count(
            words.covered(
                starts[np.bincount(window_ids)[window_ids] > 1], REPEAT_WINDOW
            )
        ),
        **_count_lines(texts),
        **{name: words.count_bytes(table) for name, table in _COUNTED_BYTES.items()},
    }


def _count_lines(texts: pa.Array) -> Columns:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids, _ = factorize(lines.flatten().filter(has_word))
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _count_distinct(text_indices, line_ids, len(texts)),
    }


def _count_distinct(
    text_indices: np.ndarray, ids: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.bincount(
        pc.unique(text_indices << 32 | ids).to_numpy() >> 32, minlength=n_texts
    )
