"""Test that searching a cell in abridged chunks returns the same matches as searching its full text."""

import random
import re
from itertools import product

import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import to_multiset, link, rows, write_tables
from trialweave.functions.search import abridge, search_terms
from trialweave.operators.ordering import BLOCK_BITS
from trialweave.plans.publishing.view import search_rows

TERMS = ["ab", "bba", "a b", ">b", "b<", "<a", "\0"]
TERM_CONTEXTS = list(product(["", "a", "bb", "b<x"], ["", "b", "x>a", "<x>b"]))


def match_visible_terms(html, terms):
    text = re.sub("<[^>]*>", "", html).lower()
    return [term in text for term in terms]


def test_search_terms_are_lowercased_and_preserve_quoted_phrases():
    assert search_terms('Approved  "Kinase inhibitor" ca2+') == [
        "approved",
        "kinase inhibitor",
        "ca2+",
    ]


def test_abridge_preserves_term_matches_in_any_context(spark, monkeypatch):
    monkeypatch.setattr("trialweave.functions.search.ABRIDGE_ABOVE", 0)
    rng = random.Random(3)
    fragments = ["a", "B", "b", " ", "<", ">", "\n", "x" * 7]
    chunks = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5000)]
    results = (
        spark.createDataFrame(pa.table({"run": chunks}))
        .select("run", abridge(F.col("run"), TERMS))
        .collect()
    )
    assert sum(len(abridged) < len(chunk) for chunk, abridged in results) > 1000
    for (chunk, abridged), (prefix, suffix) in product(results, TERM_CONTEXTS):
        assert match_visible_terms(
            prefix + abridged + suffix, TERMS
        ) == match_visible_terms(prefix + chunk + suffix, TERMS), chunk


def test_abridged_length_does_not_grow_with_link_count(spark):
    chunks = [
        ", ".join(formatter(f"NCT0{i}") for i in range(20_000))
        for formatter in (link, str, "<{}".format)
    ]
    abridged_df = spark.createDataFrame(pa.table({"run": chunks})).select(
        abridge(F.col("run"), ["nct0777", "absent"])
    )
    assert all(
        "nct0777" in text and len(text) < 100 for (text,) in abridged_df.collect()
    )


def test_terms_and_tags_may_span_blocks(spark, tmp_path):
    ids = [link(f"NCT0{i}") for i in range(120)]
    ids[79:81] = ["open <tag", "hidden"]
    trials = [
        {"row_ord": (i // 40 << BLOCK_BITS) + i, "raw_id": raw_id, "drugs": "Alphavir"}
        for i, raw_id in enumerate(ids)
    ]
    data_dir = write_tables(
        tmp_path,
        trials=trials,
        compounds=[{"compound_name": "Alphavir", "refs": "PMID:1"}],
    )
    matching_queries = [
        '"nct039, nct040"',
        "nct020 NCT0100",
        '"open nct081"',
        '"nct0119  pmid"',
    ]
    non_matching_queries = ["hidden", "href", '"nct020, nct0100"']
    matches_df = search_rows(
        spark, data_dir, [*matching_queries, *non_matching_queries]
    )
    assert rows(matches_df, "search_no") == to_multiset((1,), (2,), (3,), (4,))
