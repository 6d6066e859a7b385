"""A persisted trigram index for substring search that returns exactly the same results as a full scan.

Texts are split into short overlapping passages, and each trigram's posting list holds the passages it starts in. If
whole texts were indexed instead, a long one would contain nearly every trigram and have to be read for every search.

A search intersects the posting lists of each term's rarest trigrams, keeps the texts with candidates for every term,
and reads only those passages to verify them. Terms of up to three characters are resolved from the posting lists alone.
"""

import json
import math
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.text import literal_array
from trialweave.operators.ordering import ordered_join
from trialweave.operators.partitioning import repartition_for_fan_out, n_cores
from trialweave.operators.skew import skew_join
from trialweave.serving.passages import split_into_passages
from trialweave.serving.shelves import (
    PARTITION_COLUMN,
    prune_partitions,
    partition_for_keys,
    write_shelved,
)
from trialweave.sources.filesystem import FileSystem
from trialweave.workspace import materialize

NGRAM_SIZE = 3

# Maximum trigrams looked up per term. More lookups would cost more than verifying the few false positives.
_POSTING_LISTS_PER_TERM = 6

# A text's consecutive passages are colocated in groups of 2 ** _PASSAGE_GROUP_BITS.
_PASSAGE_GROUP_BITS = 6

_SCHEMAS = {
    "grams": f"gram string, n_passages long, {PARTITION_COLUMN} int",
    "postings": f"gram string, doc long, passage long, {PARTITION_COLUMN} int",
    "passages": f"doc long, passage long, text string, {PARTITION_COLUMN} int",
}


class IndexLayout(NamedTuple):
    """Passage size and partitioning settings for an index. They do not affect search results."""

    passage_chars: int = 256
    overlap_chars: int = 32
    shelf_passages: int = 2**18
    max_posting_shelves: int = 4096


class _SearchTerm(NamedTuple):
    """A term with its search number and the trigrams to look up. ``grams`` is empty if the term is too short."""

    search_no: int
    text: str
    grams: list[str]


def write_text_index(
    pieces: DataFrame, folder: str, layout: IndexLayout = IndexLayout()
) -> None:
    """Write an index of materialized ``pieces`` to a new folder. ``doc`` must be a long. See the ``passages`` module."""
    if layout.overlap_chars < NGRAM_SIZE - 1:
        raise ValueError("passages must overlap enough for every trigram to lie in one")
    spark = pieces.sparkSession
    n_passages = (
        pieces.agg(F.sum(F.ceil(F.length("text") / layout.passage_chars))).first()[0]
        or 1
    )
    n_partitions = max(math.ceil(n_passages / layout.shelf_passages), n_cores(spark))
    passages = split_into_passages(pieces, layout.passage_chars, layout.overlap_chars)
    write_shelved(
        passages,
        _passage_partition(n_partitions),
        ["doc", "passage"],
        f"{folder}/passages",
    )

    # The last two n-grams of a passage are shorter, so that every character starts one.
    grams = F.array_distinct(
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{1,{NGRAM_SIZE}}}))."), 1)
    )
    stored_passages = repartition_for_fan_out(
        _read_index_table(spark, folder, "passages")
    )
    postings = stored_passages.select(
        F.explode_outer(grams).alias("gram"), "doc", "passage"
    )
    partition_expr = partition_for_keys(
        min(n_partitions, layout.max_posting_shelves), "gram"
    )
    write_shelved(postings, partition_expr, ["gram"], f"{folder}/postings")
    counts = (
        _read_index_table(spark, folder, "postings")
        .groupBy("gram", PARTITION_COLUMN)
        .agg(F.count("*").alias("n_passages"))
    )
    counts.sortWithinPartitions("gram").write.parquet(f"{folder}/grams")
    settings = {**layout._asdict(), "shelves": n_partitions}
    FileSystem(spark, folder).write_text(f"{folder}/layout.json", json.dumps(settings))


class TextIndex:
    """Reader for an index written by ``write_text_index``. ``grams`` lists each ``gram`` with its ``n_passages``."""

    def __init__(self, spark: SparkSession, folder: str):
        settings = json.loads(
            FileSystem(spark, folder).read_text(f"{folder}/layout.json")
        )
        self._n_shelves = settings.pop("shelves")
        self._layout = IndexLayout(**settings)
        self.grams, self._postings, self._passages = (
            _read_index_table(spark, folder, name) for name in _SCHEMAS
        )

    def search(
        self, searches: Sequence[Sequence[str]], doc_groups: DataFrame | None = None
    ) -> DataFrame:
        """Return every ``doc`` that contains all terms of a search, with the search's one-based ``search_no``.

        Terms can be any length and are matched exactly. A search with no non-empty terms returns no rows.

        ``doc_groups`` optionally maps a group ID, ``whole``, to each member ``doc``. The groups that have every term in
        some member are then returned as ``doc`` instead. A document shared by groups is stored and verified only once.
        """
        terms, partition_ids = self._plan(searches)
        if not terms:
            return self._passages.select(F.lit(0).alias("search_no"), "doc").limit(0)
        candidates = materialize(self._candidates(terms, partition_ids))
        is_exact_match = _lookup_by_term(
            [len(term.text) <= NGRAM_SIZE for term in terms], "boolean"
        )
        unverified = candidates.filter(~is_exact_match)
        if len(terms) > len({term.search_no for term in terms}):
            candidate_docs = _match_all_terms(candidates, terms, doc_groups)
            if doc_groups is not None:
                candidate_docs = (
                    doc_groups.join(candidate_docs.toDF("search_no", "whole"), "whole")
                    .select("search_no", "doc")
                    .distinct()
                )
            unverified = materialize(
                skew_join(unverified, candidate_docs, ["search_no", "doc"], "left_semi")
            )
        verified = self._verify(unverified, terms)
        return _match_all_terms(
            verified.unionByName(
                candidates.filter(is_exact_match).select(verified.columns)
            ),
            terms,
            doc_groups,
        )

    def _plan(
        self, searches: Sequence[Sequence[str]]
    ) -> tuple[list[_SearchTerm], list[int]]:
        """Return the terms of the searches that can match, and the partition IDs of their selected trigrams."""

        def extract_trigrams(text: str) -> list[str]:
            # Only this prefix is guaranteed to fit in the passage where the term starts.
            prefix = text[: self._layout.overlap_chars + 1]
            return sorted(
                {
                    prefix[start : start + NGRAM_SIZE]
                    for start in range(len(prefix) - NGRAM_SIZE + 1)
                }
            )

        query_terms = [
            (search_no, text)
            for search_no, texts in enumerate(searches, 1)
            for text in dict.fromkeys(texts)
            if text
        ]
        gram_stats = self.grams.filter(
            F.col("gram").isin(
                [gram for _, text in query_terms for gram in extract_trigrams(text)]
            )
        )
        gram_stats = {row.gram: row for row in gram_stats.collect()}
        unmatched_searches = {
            search_no
            for search_no, text in query_terms
            if not gram_stats.keys() >= {*extract_trigrams(text)}
        }
        terms = [
            _SearchTerm(
                search_no,
                text,
                sorted(
                    extract_trigrams(text), key=lambda gram: gram_stats[gram].n_passages
                )[:_POSTING_LISTS_PER_TERM],
            )
            for search_no, text in query_terms
            if search_no not in unmatched_searches
        ]
        return terms, sorted(
            {
                gram_stats[gram][PARTITION_COLUMN]
                for term in terms
                for gram in term.grams
            }
        )

    def _candidates(
        self, terms: list[_SearchTerm], partition_ids: list[int]
    ) -> DataFrame:
        """Find the passages where each term may start. Terms are identified by a zero-based ``term_no``."""
        gram = F.col("gram")
        predicates = [
            gram.isin(term.grams) if term.grams else gram.startswith(term.text)
            for term in terms
        ]
        postings = self._postings.filter(reduce(or_, predicates))
        if all(term.grams for term in terms):
            postings = postings.filter(F.col(PARTITION_COLUMN).isin(partition_ids))
        term_numbers = F.array_compact(
            F.array(
                *(
                    F.when(predicate, term_no)
                    for term_no, predicate in enumerate(predicates)
                )
            )
        )
        gram_counts = (
            postings.withColumn("term_no", F.explode(term_numbers))
            .groupBy("term_no", "doc", "passage")
            .count()
        )
        candidates = gram_counts.filter(
            F.col("count") >= _lookup_by_term([len(term.grams) for term in terms])
        ).drop("count")
        return candidates.withColumn(
            "search_no", _lookup_by_term([term.search_no for term in terms])
        )

    def _verify(self, candidates: DataFrame, terms: list[_SearchTerm]) -> DataFrame:
        """Keep the candidates that contain their term, reading later passages for terms that exceed the overlap."""
        size, overlap = self._layout[:2]
        n_extra_passages = [
            max(math.ceil((len(term.text) - 1 - overlap) / size), 0) for term in terms
        ]
        last_passage = F.col("first") + _lookup_by_term(n_extra_passages)
        lookup_keys = candidates.withColumnRenamed("passage", "first")
        lookup_keys = lookup_keys.withColumn(
            "passage", F.explode(F.sequence("first", last_passage))
        )
        pruned_passages = prune_partitions(
            self._passages, lookup_keys, _passage_partition(self._n_shelves)
        )
        candidate_texts = pruned_passages.join(lookup_keys, ["doc", "passage"])
        if any(n_extra_passages):
            trimmed_text = F.when(
                F.col("passage") < last_passage, F.left("text", F.lit(size))
            ).otherwise(F.col("text"))
            joined_text = ordered_join(trimmed_text, ["passage"], "").alias("text")
            candidate_texts = candidate_texts.groupBy(
                "search_no", "term_no", "doc", "first"
            ).agg(joined_text)
        matches = candidate_texts.filter(
            F.col("text").contains(
                _lookup_by_term([term.text for term in terms], "string")
            )
        )
        return matches.select("search_no", "term_no", "doc")


def _read_index_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{folder}/{name}")


def _passage_partition(n_partitions: int) -> Column:
    return partition_for_keys(
        n_partitions, "doc", F.shiftright("passage", _PASSAGE_GROUP_BITS)
    )


def _lookup_by_term(values: list, element_type: str = "int") -> Column:
    return F.get(literal_array(values, element_type), "term_no")


def _match_all_terms(
    hits: DataFrame, terms: list[_SearchTerm], doc_groups: DataFrame | None
) -> DataFrame:
    """Return each ``search_no`` and ``doc`` (or group in ``doc_groups``) with ``hits`` for every term of the search."""
    if doc_groups is not None:
        group_hits = skew_join(
            doc_groups, hits.select("search_no", "term_no", "doc").distinct(), "doc"
        )
        hits = group_hits.select("search_no", "term_no", F.col("whole").alias("doc"))
    n_terms = _lookup_by_term(
        [sum(other.search_no == term.search_no for other in terms) for term in terms]
    )
    term_coverage = hits.groupBy("search_no", "doc").agg(
        (F.count_distinct("term_no") == F.max(n_terms)).alias("complete")
    )
    return term_coverage.filter("complete").drop("complete")
