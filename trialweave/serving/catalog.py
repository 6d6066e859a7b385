"""The serving copy of a published catalog: its view, its links and a search index, as separate Parquet tables.

A request looks up its matches in the index, sorts only their row numbers and sort keys, and then fetches the cells and
links for the requested page. Links stay in blocks throughout, so a compound can have any number of them.

A row's cells and links are indexed separately, so rows with the same name share one indexed link list. Both documents
include the cell separators between them, so only a phrase with a full separator inside it can span the two. For such
phrases the index finds the rows that contain every fragment, and only those candidates are read and verified.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.markup import visible_text
from trialweave.functions.periods import floor_div
from trialweave.functions.search import (
    condense_for_search,
    contains_all_terms,
    search_terms,
)
from trialweave.functions.text import null_to_empty
from trialweave.operators import display, ordering
from trialweave.operators.enrich import LIST_SEPARATOR
from trialweave.operators.skew import skew_join
from trialweave.schema import ROW_ORDER, require_columns
from trialweave.serving.passages import rank_texts
from trialweave.serving.shelves import (
    PARTITION_COLUMN,
    prune_partitions,
    partition_for_keys,
    write_shelved,
)
from trialweave.serving.text_index import IndexLayout, TextIndex, write_text_index
from trialweave.sources.delimited import SOURCE_COLUMN, read_delimited_export
from trialweave.sources.filesystem import FileSystem
from trialweave.sources.sinks import publish, list_published_runs
from trialweave.workspace import materialize, run_concurrently

LINKS_COLUMN = "trials_html"
SORTABLE_COLUMNS = (*display.VIEW_COLUMNS, "n_links")

# Target amount of text per partition of the links table.
LINK_PARTITION_BYTES = 2**27

_LINKS_SCHEMA = (
    f"owner string, block_no long, {LINKS_COLUMN} string, {PARTITION_COLUMN} int"
)

# Sentinel piece numbers that sort the separators around a link list first and last, whatever the block numbers.
_FIRST_PIECE, _LAST_PIECE = -(2**62), 2**62

# Placeholder for the links in a row's cell text. Search terms are lowercase, so none can match across it.
_LINKS_MARKER = "L"


class Request(NamedTuple):
    """A request for the rows matching a search, sorted by one column: either all rows or one zero-based ``page``."""

    search: str = ""
    sort_by: str = "drug_status"
    descending: bool = False
    page: int | None = None


class ReadingCopy:
    """The serving tables that ``ReadingCopy.of`` wrote to ``folder``. Reuse the instance across requests."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.rows = spark.read.parquet(f"{folder}/rows")
        self.index = TextIndex(spark, f"{folder}/index")
        self._cells = spark.read.parquet(f"{folder}/cells")
        self._links = spark.read.schema(_LINKS_SCHEMA).parquet(f"{folder}/links")
        self._link_shelf = partition_for_keys(
            int(FileSystem(spark, folder).read_text(f"{folder}/link_shelves")), "owner"
        )

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        catalog_dir: str,
        copy_dir: str | None = None,
        layout: IndexLayout = IndexLayout(),
        link_shelf_bytes: int = LINK_PARTITION_BYTES,
    ) -> "ReadingCopy":
        """Load or build the serving copy of the catalog published in ``catalog_dir``, with links inline or in blocks.

        The copy is built from the published files alone, once per refresh run, and cached under ``copy_dir`` (default
        ``catalog_dir/reading``). Runs are immutable, so a copy cannot go stale. Pass a single run's folder instead to
        keep pagination stable across refreshes. A catalog's TSV file or files are also accepted; because these can
        change, their copy is rebuilt in the shared folder on every call.
        """
        catalog_path = str(catalog_dir).rstrip("/")
        links_path = None
        output_dir = None
        run_dir = [catalog_path, *list_published_runs(spark, catalog_path)][-1]
        publish_dir, _, run_name = run_dir.rpartition("/runs/")
        if publish_dir and run_dir in list_published_runs(spark, publish_dir):
            output_dir = f"{copy_dir or publish_dir + '/reading'}/{run_name}"
            if copies := list_published_runs(spark, output_dir):
                return cls(spark, copies[-1])
            catalog_path = f"{run_dir}/catalog"
            links_path = f"{run_dir}/trial_links"
            links_path = (
                links_path if FileSystem(spark, links_path).exists(links_path) else None
            )
        entries, blocks = _read_published(spark, catalog_path, links_path)
        n_partitions = math.ceil(
            (blocks.agg(F.sum(F.octet_length(LINKS_COLUMN))).first()[0] or 1)
            / link_shelf_bytes
        )
        view = display.catalog_view(
            entries.withColumn(LINKS_COLUMN, F.lit("")),
            keys=(ROW_ORDER, "owner", "n_links"),
        )
        cells = materialize(_build_cell_texts(entries))
        writers = {
            "cells": cells.write.parquet,
            "rows": view.drop(LINKS_COLUMN).orderBy(ROW_ORDER).write.parquet,
            "links": partial(
                write_shelved,
                blocks,
                partition_for_keys(n_partitions, "owner"),
                ["owner", "block_no"],
            ),
            "link_shelves": lambda path: FileSystem(spark, path).write_text(
                path, str(n_partitions)
            ),
            "index": lambda path: write_text_index(
                materialize(_build_index_texts(cells, blocks)), path, layout
            ),
        }
        return cls(spark, publish(spark, output_dir, writers))

    def search(self, queries: Sequence[str]) -> DataFrame:
        """Return ``search_no`` and ``row_ord`` for the catalog rows that ``display.run_searches`` would match."""
        searches = [search_terms(query) for query in queries]
        hits = self._matches(searches)
        empty_searches = [
            search_no for search_no, terms in enumerate(searches, 1) if not any(terms)
        ]
        return reduce(
            DataFrame.union,
            (
                self.rows.select(F.lit(search_no), ROW_ORDER)
                for search_no in empty_searches
            ),
            hits,
        )

    def place(self, requests: Sequence[Request], page_size: int) -> DataFrame:
        """Return the view rows for each request with their sort positions, without links.

        Rows include ``request_no`` and ``place`` (both one-based), ``page_no`` and the request's ``n_matches``.
        ``n_links`` sorts numerically; other columns sort as case-insensitive text with tags stripped and nulls
        treated as empty. Ties preserve catalog order in both sort directions.
        """
        if any(request.sort_by not in SORTABLE_COLUMNS for request in requests):
            raise ValueError(f"sort_by must be one of {', '.join(SORTABLE_COLUMNS)}")
        if page_size < 1:
            raise ValueError("size must be positive")
        searches = [search_terms(request.search) for request in requests]
        hits = materialize(self._matches(searches).toDF("request_no", ROW_ORDER))

        def rank_matches(request_no: int, request: Request) -> DataFrame:
            request_hits = (
                hits.filter(F.col("request_no") == request_no)
                if any(searches[request_no - 1])
                else self.rows
            )
            matches = (
                request_hits
                if request_hits is self.rows
                else self.rows.join(request_hits, ROW_ORDER, "left_semi")
            )
            sort_keys = self._sort_keys(matches, request.sort_by)
            order = [F.desc("value") if request.descending else "value", ROW_ORDER]
            if request.page is None:
                ranked = ordering.number_rows(sort_keys, order)
            else:
                ranked = ordering.sorted_page(sort_keys, order, request.page, page_size)
            return ranked.select(
                F.lit(request_no).alias("request_no"),
                "place",
                floor_div(F.col("place") - 1, page_size).alias("page_no"),
                F.lit(request_hits.count()).cast("long").alias("n_matches"),
                ROW_ORDER,
            )

        results = run_concurrently(
            self.spark,
            *(partial(rank_matches, *args) for args in enumerate(requests, 1)),
        )
        return materialize(
            materialize(reduce(DataFrame.union, results)).join(self.rows, ROW_ORDER)
        )

    def with_link_blocks(self, ranked: DataFrame) -> DataFrame:
        """Join ``trials_html`` to the output of ``place``, one row per ``block_no``. Rows without links get nulls."""
        return self._attach(ranked, self._blocks_of(ranked))

    def with_link_cells(self, ranked: DataFrame) -> DataFrame:
        """Join each row from ``place`` to all its links as one ``trials_html`` value, which must fit in 2 GB."""
        all_links = ordering.ordered_join(
            F.col(LINKS_COLUMN), ["block_no"], LIST_SEPARATOR
        ).alias(LINKS_COLUMN)
        return self._attach(
            ranked, self._blocks_of(ranked).groupBy("owner").agg(all_links)
        )

    def _matches(self, searches: Sequence[Sequence[str]]) -> DataFrame:
        """Return ``search_no`` and ``row_ord`` for rows with every term of a search. Empty searches match nothing."""
        docs = F.explode(F.array_compact(F.array("cells_doc", "links_doc")))
        row_docs = self._cells.select(
            F.col(ROW_ORDER).alias("whole"), docs.alias("doc")
        )
        fragments = [
            [fragment for term in terms for fragment in _split_search_term(term)]
            for terms in searches
        ]
        hits = self.index.search(fragments, row_docs).toDF("search_no", ROW_ORDER)
        spanning_terms = {
            search_no: [*filter(_spans_cell_boundary, terms)]
            for search_no, terms in enumerate(searches, 1)
        }
        if not (
            spanning_terms := {
                search_no: phrases
                for search_no, phrases in spanning_terms.items()
                if phrases
            }
        ):
            return hits
        hits = materialize(hits)
        needs_verification = F.col("search_no").isin(list(spanning_terms))
        return hits.filter(~needs_verification).union(
            self._holding(hits.filter(needs_verification), spanning_terms)
        )

    def _holding(
        self, candidates: DataFrame, phrases: dict[int, list[str]]
    ) -> DataFrame:
        """Filter ``candidates`` to the rows whose full text contains all ``phrases`` of their search.

        Link lists are condensed to their ends and matches first.
        """
        all_phrases = sorted(set().union(*phrases.values()))
        rows = materialize(candidates.join(self._cells, ROW_ORDER))
        blocks = _build_link_texts(self._blocks_of(rows)).withColumn(
            "text", condense_for_search(F.col("text"), all_phrases)
        )
        link_lists = blocks.groupBy("owner").agg(
            ordering.ordered_join(F.col("text"), ["piece"], "").alias("text")
        )
        link_lists = link_lists.withColumn(
            "text", condense_for_search(F.col("text"), all_phrases)
        )
        text = F.concat("before", null_to_empty("text"), "after")
        predicates = (
            (F.col("search_no") == search_no) & contains_all_terms(text, terms)
            for search_no, terms in phrases.items()
        )
        return (
            skew_join(rows, link_lists, "owner", "left")
            .filter(reduce(or_, predicates))
            .select(candidates.columns)
        )

    def _blocks_of(self, rows: DataFrame) -> DataFrame:
        owners = materialize(rows.select("owner").dropna().distinct())
        pruned_links = prune_partitions(self._links, owners, self._link_shelf).drop(
            PARTITION_COLUMN
        )
        return pruned_links.join(_hint_hash_join(owners), "owner", "left_semi")

    def _attach(self, ranked: DataFrame, links: DataFrame) -> DataFrame:
        linked = links.join(_hint_hash_join(ranked), "owner")
        return linked.unionByName(
            ranked.filter(F.col("owner").isNull()), allowMissingColumns=True
        )

    def _sort_keys(self, rows: DataFrame, column: str) -> DataFrame:
        """Return each ``row_ord`` with a compact sort key, ``value``, that orders the same way as ``column``."""
        if column != LINKS_COLUMN:
            sort_key = F.col(column) if column == "n_links" else _to_search_text(column)
            return rows.select(ROW_ORDER, sort_key.alias("value"))
        ranks = rank_texts(
            materialize(
                _build_link_texts(self._blocks_of(rows)).withColumnRenamed(
                    "owner", "doc"
                )
            )
        )
        ranked = skew_join(
            rows.select(ROW_ORDER, "owner"),
            ranks.toDF("owner", "value"),
            "owner",
            "left",
        )
        return ranked.select(ROW_ORDER, F.zeroifnull("value").alias("value"))


def _read_published(
    spark: SparkSession, catalog_path: str, links_path: str | None
) -> tuple[DataFrame, DataFrame]:
    """Read the catalog rows and their link blocks. Rows get ``n_links`` and, if they have links, an ``owner`` join key.

    A catalog without ``row_ord`` is numbered in file order. An inline link list becomes block 0 and is not counted.
    """
    catalog = read_delimited_export(spark, catalog_path, schema=None, with_source=True)
    required_cols = [
        name
        for name in display.VISIBLE_COLUMNS
        if name != LINKS_COLUMN or links_path is None
    ]
    require_columns(
        catalog.drop(SOURCE_COLUMN),
        required_cols,
        f"the published catalog {catalog_path}",
    )
    catalog = materialize(
        catalog.withColumn(
            SOURCE_COLUMN, F.col(SOURCE_COLUMN).dropFields("record", "n_fields")
        )
    )
    if ROW_ORDER not in catalog.columns:
        row_numbers = materialize(
            ordering.number_rows(
                catalog.select(SOURCE_COLUMN), [SOURCE_COLUMN], ROW_ORDER
            )
        )
        catalog = materialize(catalog.join(_hint_hash_join(row_numbers), SOURCE_COLUMN))
    catalog = catalog.withColumn(ROW_ORDER, F.col(ROW_ORDER).cast("long"))
    if links_path is None:
        owner = F.when(F.col(LINKS_COLUMN).isNotNull(), F.col(ROW_ORDER).cast("string"))
        entries = catalog.withColumns(
            {"owner": owner, "n_links": F.lit(None).cast("long")}
        )
        return (
            entries.drop(LINKS_COLUMN),
            entries.select(
                "owner", F.lit(0).cast("long").alias("block_no"), LINKS_COLUMN
            ).dropna(),
        )

    links = read_delimited_export(spark, links_path, schema=None)
    join_key, count_col = (
        (ROW_ORDER, "n_trials")
        if ROW_ORDER in links.columns
        else ("compound_name", "n_links")
    )
    require_columns(
        links, (join_key, "block", LINKS_COLUMN), f"the published links {links_path}"
    )
    require_columns(catalog, (count_col,), f"the published catalog {catalog_path}")
    owner = null_to_empty(F.col(join_key).cast("string"))
    n_links = F.col(count_col).cast("long")
    blocks = links.select(
        owner.alias("owner"),
        F.col("block").cast("long").alias("block_no"),
        LINKS_COLUMN,
    )
    entries = catalog.withColumns(
        {"owner": F.when(n_links > 0, owner), "n_links": n_links}
    )
    return entries, materialize(blocks.fillna(""))


def _build_cell_texts(entries: DataFrame) -> DataFrame:
    """Build each row's searchable text ``before`` and ``after`` its links, and the IDs of its two index documents."""
    cells = [_to_search_text(name) for name in display.VISIBLE_COLUMNS]
    links_index = display.VISIBLE_COLUMNS.index(LINKS_COLUMN)
    before = F.concat_ws(display.CELL_SEPARATOR, *cells[:links_index], F.lit("")).alias(
        "before"
    )
    after = F.concat_ws(
        display.CELL_SEPARATOR, F.lit(""), *cells[links_index + 1 :]
    ).alias("after")
    # The IDs are nondeterministic across task retries, so materialize them before use.
    doc_id = F.monotonically_increasing_id().alias("cells_doc")
    rows = materialize(entries.select(ROW_ORDER, "owner", before, after, doc_id))
    link_docs = rows.groupBy("owner").agg(
        F.bitwise_not(F.min("cells_doc")).alias("links_doc")
    )
    return skew_join(rows, link_docs, "owner", "left")


def _build_index_texts(cells: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build the ``pieces`` to index: each row's cells and, once per owner, its link blocks between two separators."""
    marker = F.when(F.col("owner").isNotNull(), _LINKS_MARKER).otherwise("")
    rows = cells.select(
        "cells_doc", F.lit(_FIRST_PIECE), F.concat("before", marker, "after")
    )
    link_docs = cells.select("owner", "links_doc").dropna().distinct()
    separators = link_docs.select(
        "links_doc",
        F.explode(F.lit([_FIRST_PIECE, _LAST_PIECE])),
        F.lit(display.CELL_SEPARATOR),
    )
    links = skew_join(_build_link_texts(blocks), link_docs, "owner").select(
        "links_doc", "piece", "text"
    )
    return rows.union(separators).union(links).toDF("doc", "piece", "text")


def _spans_cell_boundary(term: str) -> bool:
    return display.CELL_SEPARATOR in term[1:-1]


def _split_search_term(term: str) -> list[str]:
    """Split ``term`` into fragments that a matching row's cells or links must contain; usually just ``term`` itself."""
    if not _spans_cell_boundary(term):
        return [term]
    return [
        fragment for fragment in term.split(display.CELL_SEPARATOR) if fragment
    ] or [display.CELL_SEPARATOR]


def _build_link_texts(blocks: DataFrame) -> DataFrame:
    """Convert each block to a ``piece`` of searchable ``text``. All but an owner's first get a leading separator."""
    first_blocks = blocks.groupBy("owner").agg(
        F.min("block_no").alias("block_no"), F.lit("").alias("separator")
    )
    text = F.concat(
        F.coalesce("separator", F.lit(LIST_SEPARATOR)), _to_search_text(LINKS_COLUMN)
    )
    joined = blocks.join(first_blocks, ["owner", "block_no"], "left")
    return joined.select("owner", F.col("block_no").alias("piece"), text.alias("text"))


def _to_search_text(column: str) -> Column:
    return F.lower(visible_text(null_to_empty(column)))


def _hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a materialized DataFrame as the build side of a hash join, to avoid sorting the links on the other side."""
    return df.hint(
        "broadcast" if df.count() <= ordering.SHALLOW_PAGE_ROWS else "shuffle_hash"
    )
