"""Tests that hyperdimensional profiles approximate exact trigram cosine similarity and classify held-out documents."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import to_multiset, collect_as_dict, rows
from trialweave.llm import language, queries

LABELLED_SCHEMA = "lang string, text string"

# Two synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdeé", "bb": "defghñ"}
TRAINING_ROWS = [
    (lang, prose(seed, 200, letters=letters))
    for lang, letters in ALPHABETS.items()
    for seed in range(5)
]


@pytest.fixture(scope="module")
def prototypes(spark):
    invalid_rows = [(None, "unlabelled"), ("cc", None), ("dd", "123")]
    return language.learn_prototypes(
        spark.createDataFrame([*TRAINING_ROWS, *invalid_rows], LABELLED_SCHEMA)
    )


def trigram_counts(text):
    padded = f" {text} "
    return Counter(padded[start : start + 3] for start in range(len(padded) - 2))


def test_scores_approximate_trigram_cosine_similarity(spark, prototypes):
    profile = sum(
        (trigram_counts(text) for lang, text in TRAINING_ROWS if lang == "aa"),
        Counter(),
    )
    texts = {
        n_words: prose(99, n_words, letters=ALPHABETS["aa"])
        for n_words in (5, 50, 250_000)
    }
    predictions = language.identify_languages(
        documents(spark, list(texts.items())), prototypes
    ).collect()
    assert prototypes.languages == ["aa", "bb"]
    for row in predictions:
        counts = trigram_counts(texts[row.doc_id])
        dot = sum(count * profile[trigram] for trigram, count in counts.items())
        assert row.lang_pred == "aa"
        assert row.score == pytest.approx(
            dot / math.hypot(*counts.values()) / math.hypot(*profile.values()), abs=0.05
        )


def test_trigram_vector_sums_match_naive_sum_at_any_frequency():
    large_alphabet = "".join(map(chr, range(0x4E00, 0x5000)))
    texts = [
        prose(1, 20_000, letters="abcdefghijklmnop"),
        None,
        prose(2, 300, letters=large_alphabet),
        "a" * 999,
        "b",
    ]
    text_indices, trigrams = language._extract_trigrams(pa.array(texts))
    vectors = 1 - 2 * language._make_trigram_encoder(trigrams, 64)(
        np.arange(len(trigrams))
    ).astype(int)
    expected = [
        vectors[text_indices == index].sum(axis=0) for index in range(len(texts))
    ]
    assert np.array_equal(
        language._sum_trigram_vectors(text_indices, trigrams, len(texts), 64), expected
    )


def test_prediction_uses_letter_order_and_ignores_case_and_punctuation(spark):
    model = language.learn_prototypes(
        spark.createDataFrame([("up", "abc abc"), ("down", "cba cba")], LABELLED_SCHEMA)
    )
    result_df = language.identify_languages(
        documents(spark, [(1, "...ABC, 12 abc!"), (2, "cba cba")], 1), model
    )
    assert rows(result_df) == to_multiset((1, "up", 1.0, True), (2, "down", 1.0, True))


def test_breaks_ties_by_language_sort_order(spark):
    model = language.learn_prototypes(
        spark.createDataFrame([("zz", "same"), ("yy", "same")], LABELLED_SCHEMA)
    )
    assert (
        language.identify_languages(documents(spark, [(1, "same")]), model)
        .first()
        .lang_pred
        == "yy"
    )


def test_only_non_alphabetic_texts_are_undetermined(spark, prototypes):
    result_df = language.identify_languages(
        documents(spark, EDGE_CASE_ROWS), prototypes
    )
    assert result_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    non_alpha_ids = (9001, 9002, 9003, 9004, None)
    assert rows(result_df.filter("lang_pred = 'und'")) == Counter(
        (doc_id, "und", 0.0, False) for doc_id in non_alpha_ids
    )


def test_drops_unknown_script_and_preserves_remaining_rows(spark, prototypes):
    scripts = "абвгде", ALPHABETS["bb"]
    records = [
        (doc_id, prose(doc_id, 30, letters=scripts[doc_id % 2]))
        for doc_id in range(1200)
    ]
    docs = documents(spark, records, 1)
    assert rows(language.keep_known_languages(docs, prototypes)) == rows(
        docs.filter("doc_id % 2 = 1")
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = language.learn_prototypes(spark.createDataFrame([], LABELLED_SCHEMA))
    result_df = language.identify_languages(
        documents(spark, [(1, "text"), (2, None)]), model
    )
    assert rows(result_df) == to_multiset((1, "und", 0.0, True), (2, "und", 0.0, False))
    assert language.identify_languages(documents(spark, []), model).isEmpty()


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1"):
        language.learn_prototypes(
            spark.createDataFrame(TRAINING_ROWS, LABELLED_SCHEMA), max_languages=1
        )


def test_held_out_accuracy_on_generated_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    predictions = collect_as_dict(
        queries.predict_languages(spark, data_dir).filter(F.col("held_out")),
        "doc_id",
        "lang_pred",
    )
    labels = collect_as_dict(queries.read_documents(spark, data_dir), "doc_id", "lang")
    assert (
        sum(labels[doc_id] == lang for doc_id, lang in predictions.items())
        > 0.95 * len(predictions)
        > 100
    )
