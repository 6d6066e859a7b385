"""Test that signature-based similarity joins match a brute-force pairwise comparison."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, rows
from trialweave.operators.phrases import find_phrases
from trialweave.operators.similarity import (
    MAX_SHORT_NAME_LENGTH,
    edit_candidates,
    find_edit_neighbours,
    find_trigram_candidates,
    find_trigram_neighbours,
)

LETTERS = "abcdeé💊 "


@pytest.fixture(scope="module")
def vocabularies():
    """Return misspelled names and their originals, covering all lengths around the signature scheme threshold."""
    rng = random.Random(7)

    def apply_random_edits(name):
        chars = list(name)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choices(
                LETTERS, k=rng.randrange(2)
            )
        return "".join(chars)

    lengths = [*range(MAX_SHORT_NAME_LENGTH + 25), 300, 380]
    known = {
        "".join(rng.choices(LETTERS, k=length)) for length in lengths for _ in range(2)
    }
    known = sorted(known | {"aaa", "aaaaaa", "ababab"})
    unknown = {apply_random_edits(name) for name in known for _ in range(5)} | {
        name[: len(name) * 3 // 4] for name in known
    }
    return sorted(unknown), known


def make_name_dfs(spark, vocabularies):
    return [
        spark.createDataFrame([(name,) for name in names], "name string")
        for names in vocabularies
    ]


def test_edit_neighbours(spark, vocabularies):
    all_pairs_df = spark.createDataFrame(
        list(product(*vocabularies)), "name string, match string"
    )
    expected = rows(
        all_pairs_df.withColumn("distance", F.levenshtein("name", "match")).filter(
            "distance <= 2"
        )
    )
    assert rows(find_edit_neighbours(*make_name_dfs(spark, vocabularies))) == expected


def test_extra_columns_are_preserved_for_short_and_long_names(spark):
    # The names are synthetic.
    short = "novelinamab"
    long = "novelinamab/otheravir/thirdomycin/fourthazole"
    names_df = spark.createDataFrame(
        list(product([f"{short}e", f"{long}e", None], [1, None])), "text string, n int"
    )
    known_df = spark.createDataFrame(
        [(short, "A"), (long, "B"), (None, "C")], "text string, owner string"
    )
    expected = [
        (f"{text}e", n, text, owner, 1)
        for text, owner in ((short, "A"), (long, "B"))
        for n in (1, None)
    ]
    assert rows(
        find_edit_neighbours(names_df, known_df),
        "name",
        "n",
        "match",
        "owner",
        "distance",
    ) == to_multiset(*expected)


def test_candidate_pairs_are_unique_across_shared_signatures(spark):
    # The names are synthetic.
    names = ["novelinamab", "novelinmab", None]
    known = ["novelinamab", "otheravir", None]
    candidates_df = edit_candidates(*make_name_dfs(spark, [names, known]))
    assert rows(candidates_df) == to_multiset(
        ("novelinamab", "novelinamab"), ("novelinmab", "novelinamab")
    )


@pytest.mark.parametrize("threshold", [0.7, 0.5, 1.0])
def test_trigram_neighbours(spark, vocabularies, threshold):
    grams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for names in vocabularies
        for name in names
    }
    scored = [
        (a, b, len(grams[a] & grams[b]) / max(len(grams[a] | grams[b]), 1))
        for a, b in product(*vocabularies)
    ]
    expected = to_multiset(
        *(
            (a, b, round(similarity, 12))
            for a, b, similarity in scored
            if similarity >= threshold
        )
    )
    assert (
        rows(find_trigram_neighbours(*make_name_dfs(spark, vocabularies), threshold))
        == expected
    )


def test_phrases_match_at_word_boundaries(spark):
    rng = random.Random(8)
    alphabet = "ab1é𐐨 -+\\E💊"
    texts = ["".join(rng.choices(alphabet, k=12)) for _ in range(300)] + [
        "b " * 20_000 + "a-1"
    ]
    names = {
        "".join(rng.choices(alphabet, k=rng.randrange(1, 4))).strip()
        for _ in range(400)
    } | {"a-1"}

    def has_phrase_match(name, text):
        padded = f" {text} "
        starts = (
            start for start in range(len(padded)) if padded.startswith(name, start)
        )
        return name in text and any(
            not (padded[s - 1].isalnum() or padded[s + len(name)].isalnum())
            for s in starts
        )

    matches_df = find_phrases(
        spark.createDataFrame([*enumerate(texts), (-1, None)], "id long, text string"),
        "id",
        "text",
        spark.createDataFrame([(name,) for name in names], "name string"),
    )
    expected = [
        (i, name)
        for i, text in enumerate(texts)
        for name in names
        if name and has_phrase_match(name, text)
    ]
    assert rows(matches_df, "id", "name") == to_multiset(*expected)


def test_names_sharing_only_a_long_suffix_are_not_candidates(spark):
    def generate_names(start_id):
        prefix = F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 7)
        return spark.range(start_id, start_id + 5_000).select(
            F.concat(prefix, F.lit(" mesenchymal stromal cell"))
        )

    candidates_df = find_trigram_candidates(
        generate_names(0), generate_names(5_000), 0.7
    ).distinct()
    assert candidates_df.count() < 5_000**2 / 50


@pytest.mark.parametrize(
    "candidates", [edit_candidates, lambda *dfs: find_trigram_candidates(*dfs, 0.7)]
)
def test_long_names_with_common_prefix_yield_about_one_candidate_each(
    spark, candidates
):
    suffix = F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 27)
    names_df = spark.range(1_000).select(
        F.concat(F.lit("recombinant human "), suffix).alias("name")
    )
    candidates_df = candidates(
        names_df.select(F.concat("name", F.lit("x"))), names_df
    ).distinct()
    assert 1_000 <= candidates_df.count() < 1_100
