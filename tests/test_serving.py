"""Test that the serving copy matches a full catalog scan while reading little data. All rows are synthetic."""

import random
import re
from collections import defaultdict
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    link,
    collect_as_dict,
    get_physical_plan,
    rows,
    write_tables,
)
from trialweave.operators import display
from trialweave.plans.publishing import browse, refresh
from trialweave.schema import MissingColumnError
from trialweave.serving.catalog import SORTABLE_COLUMNS, ReadingCopy, Request
from trialweave.serving.passages import split_into_passages, rank_texts
from trialweave.serving.text_index import IndexLayout, TextIndex, write_text_index
from trialweave.sources.sinks import get_current_run, publish, write_tsv
from trialweave.workspace import run_concurrently

CHUNKS_SCHEMA = "doc long, piece long, text string"
SMALL_LAYOUT = IndexLayout(passage_chars=16, overlap_chars=4, shelf_passages=100)


def make_chunks_df(spark, texts):
    """Split texts into chunks at random offsets, allowing empty chunks and using non-consecutive chunk numbers."""
    rng, chunks = random.Random(0), []
    for doc_id, text in enumerate(texts):
        offsets = [
            0,
            *sorted(rng.choices(range(len(text) + 1), k=rng.randint(0, 12))),
            len(text),
        ]
        chunks += [
            (doc_id, 3 * i - 5, text[start:end])
            for i, (start, end) in enumerate(zip(offsets, offsets[1:]))
        ]
    return spark.createDataFrame(rng.sample(chunks, len(chunks)), CHUNKS_SCHEMA)


def random_texts(seed, n_texts, max_length):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abc é😀\n", k=rng.randint(0, max_length)))
        for _ in range(n_texts)
    ]


@contextmanager
def stored_plans(spark):
    """Capture the physical plan of every DataFrame written or checkpointed within the context."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
        )
        patch.setattr(
            df_class,
            "write",
            property(
                lambda df: plans.append(get_physical_plan(df)) or original_write(df)
            ),
        )
        yield plans


def corrupt_shards(table_path, keep_shards):
    """Corrupt the files of all shards not in ``keep_shards`` so reads fail, and return the corrupted file count."""
    paths = [
        path
        for path in Path(table_path).glob("shelf=*/*.parquet")
        if int(path.parent.name[6:]) not in keep_shards
    ]
    for path in paths:
        path.write_bytes(b"?" * path.stat().st_size)
    return len(paths)


def test_passages_are_independent_of_chunk_boundaries(spark):
    texts = random_texts(1, 60, 50)
    expected = (
        (doc_id, pos // 8, text[pos : pos + 13])
        for doc_id, text in enumerate(texts)
        for pos in range(0, len(text), 8)
    )
    assert rows(split_into_passages(make_chunks_df(spark, texts), 8, 5)) == to_multiset(
        *expected
    )


def test_rank_texts_handles_long_common_prefixes(spark):
    prefix = "ab😀" * 9
    texts = [
        *random_texts(2, 20, 6),
        prefix,
        prefix,
        prefix + "a",
        prefix + " ",
        prefix[:-1],
        prefix[:16],
        prefix[:-1] + "\uffff",
    ]
    ranks = {text: rank for rank, text in enumerate(sorted(set(texts) - {""}), 1)}
    expected = {doc_id: ranks[text] for doc_id, text in enumerate(texts) if text}
    assert (
        collect_as_dict(rank_texts(make_chunks_df(spark, texts), size=4), "doc", "rank")
        == expected
    )


def test_index_search_matches_full_scan_for_any_term_length(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        *random_texts(3, 60, 120),
        "z",
        "az",
        "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    ]

    def sample_substring(length):
        text = rng.choice([text for text in texts if len(text) >= length])
        return text[rng.randint(0, len(text) - length) :][:length]

    queries = [[sample_substring(length)] for length in (*range(1, 26), 37, 38, 90)]
    queries += [[sample_substring(length)[:-1] + "a"] for length in (4, 6, 22, 50)]
    queries += [
        [sample_substring(1), sample_substring(3), sample_substring(4)]
        for _ in range(10)
    ]
    queries += [
        ["z"],
        ["az"],
        ["z "],
        ["q"],
        ["a", "qqq"],
        ["a" * 40],
        ["a" * 41],
        ["ab", "ab", ""],
        [],
        [""],
    ]
    write_text_index(make_chunks_df(spark, texts), str(tmp_path), SMALL_LAYOUT)
    expected = [
        (search_no, doc_id)
        for search_no, terms in enumerate(queries, 1)
        for doc_id, text in enumerate(texts)
        if any(terms) and all(term in text for term in terms)
    ]
    index = TextIndex(spark, str(tmp_path))
    assert rows(index.search(queries)) == to_multiset(*expected)
    assert index.search([["qqq"]]).isEmpty()


def test_rare_term_search_prunes_shards_when_its_document_dominates_index(
    spark, tmp_path
):
    code_col = F.format_string("nct%08d, ", F.pmod(F.xxhash64("id"), F.lit(10**8)))
    doc_col = F.when(F.col("id") % 10 == 1, F.col("id")).otherwise(0)
    chunks_df = spark.range(20_000).select(
        doc_col.alias("doc"), F.col("id").alias("piece"), code_col.alias("text")
    )
    write_text_index(
        chunks_df, str(tmp_path), IndexLayout(passage_chars=64, shelf_passages=500)
    )
    index = TextIndex(spark, str(tmp_path))
    code = chunks_df.filter("piece = 12340").first().text[:11]

    passages_df = spark.read.parquet(f"{tmp_path}/passages").filter(
        F.col("text").contains(code[4:])
    )
    trigrams_df = index.grams.filter(
        F.lit(code).contains(F.col("gram")) & (F.length("gram") == 3)
    )
    for table, required_df in {
        "passages": passages_df,
        "postings": trigrams_df,
    }.items():
        assert (
            corrupt_shards(
                tmp_path / table, {shard for (shard,) in rows(required_df, "shelf")}
            )
            >= 30
        )
    assert rows(index.search([[code], ["nct", code]])) == to_multiset((1, 0), (2, 0))


@pytest.fixture(scope="module")
def catalogs(spark, tmp_path_factory):
    """Return a catalog DataFrame and two serving copies, published with inline links and with small link blocks."""
    rng = random.Random(5)
    base_dir = tmp_path_factory.mktemp("catalogs")
    names = [
        "Alphavir",
        "Alphavir",
        "alphavir",
        "ΟΔΟΣ",
        "Σα",
        "Untried",
        *(f"Drug{i}" for i in range(24)),
    ]
    cells = [
        None,
        "kinase <b>inhibitor</b>",
        "Kinase\ninhibitor",
        "b",
        "B ",
        "<i>a",
        "-",
    ]
    columns = ("clinical_provider", "mechanism", "refs", "affinity_nm", "pubchem")
    compounds = [
        {"compound_name": name, **{column: rng.choice(cells) for column in columns}}
        for name in names
    ]
    trials = [
        {
            "raw_id": link(f"NCT{i}"),
            "drugs": "Alphavir" if i % 3 else ", ".join(rng.sample(names[6:], 2)),
        }
        for i in range(150)
    ]
    data_dir = write_tables(base_dir / "in", compounds=compounds, trials=trials)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("trialweave.operators.ordering.BLOCK_BITS", 2)
        catalog_df = refresh.refresh_catalog(spark, data_dir, base_dir / "whole")
        refresh.refresh_catalog_in_blocks(spark, data_dir, base_dir / "blocked")

    def make_copy_loader(variant):
        return lambda: ReadingCopy.of(
            spark, base_dir / variant, layout=SMALL_LAYOUT, link_shelf_bytes=1000
        )

    return catalog_df, *run_concurrently(
        spark, make_copy_loader("whole"), make_copy_loader("blocked")
    )


def test_search_matches_terms_across_blocks_and_cells(catalogs):
    catalog_df, inline_copy, block_copy = catalogs
    # Three catalog rows share the hot key as an alias, so each of its links is written three times.
    multi_block_phrase = ", ".join(
        f"nct{i}" for i in range(10, 40) if i % 3 for _ in range(3)
    )
    queries = [
        "",
        '""',
        "nct1, nct149",
        f'"{multi_block_phrase}"',
        f'"{multi_block_phrase}1"',
        '"  nct1, nct1"',
        '"nct149  "',
    ]
    queries += [
        "σ",
        "ς",
        "href",
        '"kinase inhibitor" TRIAL',
        "<i>",
        '", nct1"',
        '"  , nct"',
        '"nct2, nct5"',
    ]
    expected = rows(display.run_searches(catalog_df, queries), "search_no", "row_ord")
    assert {search_no for search_no, _ in expected} >= {3, 4, 6, 7, 8, 9}
    assert (
        rows(inline_copy.search(queries))
        == rows(block_copy.search(queries))
        == expected
    )


def test_phrase_search_at_link_cell_boundaries_matches_full_scan(catalogs):
    catalog_df, _, block_copy = catalogs
    rng = random.Random(7)
    texts = {}
    phrases = [" " * 3, " " * 6, "1  l", "  l  ", "b  nct1, nct2", "nct1  b"]
    for row in catalog_df.orderBy("row_ord").collect():
        cells = [
            re.sub("<[^>]*>", "", row[name] or "").lower()
            for name in display.VISIBLE_COLUMNS
        ]
        texts[row.row_ord] = text = display.CELL_SEPARATOR.join(cells)
        boundary = len(display.CELL_SEPARATOR.join(cells[: rng.choice([-2, -1])]))
        phrases.append(
            text[boundary - rng.randint(0, 9) : boundary + rng.randint(1, 30)]
        )
    phrases.append(min((text for text in texts.values() if "nct" in text), key=len))
    expected = [
        (search_no, key)
        for search_no, phrase in enumerate(phrases, 1)
        for key in texts
        if phrase in texts[key]
    ]
    assert rows(
        block_copy.search([f'"{phrase}"' for phrase in phrases])
    ) == to_multiset(*expected)


def test_duplicate_compound_names_share_one_indexed_link_list(spark, tmp_path):
    cells = {
        name: F.lit("") for name in display.VISIBLE_COLUMNS if name != "trials_html"
    }
    cells |= {
        "compound_name": F.lit("Alphavir"),
        "mechanism": F.format_string("m%d;", "row_ord"),
    }
    catalog_df = (
        spark.range(3000).toDF("row_ord").withColumns({**cells, "n_links": F.lit(2000)})
    )
    links_df = spark.range(2000).selectExpr(
        "'Alphavir' compound_name", "id block", "printf('NCT%08d', id) trials_html"
    )
    publish(
        spark,
        tmp_path,
        {
            "catalog": partial(write_tsv, catalog_df),
            "trial_links": partial(write_tsv, links_df),
        },
    )
    serving_copy = ReadingCopy.of(spark, tmp_path)
    assert (
        spark.read.parquet(f"{serving_copy.folder}/index/passages").count() < 3000 + 110
    )
    actual = rows(
        serving_copy.search(
            [
                "nct00001234",
                "nct00001234 m77;",
                '"m5;  nct00000000"',
                '"m5;  nct00000001"',
            ]
        )
    )
    assert actual == to_multiset(
        *((1, row_ord) for row_ord in range(3000)), (2, 77), (3, 5)
    )


def test_pagination_matches_full_sort_for_both_catalog_formats(catalogs):
    catalog_df, inline_copy, block_copy = catalogs
    requests = [
        Request("", column, i % 2 == 0, i % 3)
        for i, column in enumerate(display.VIEW_COLUMNS)
    ]
    requests += [
        Request("nct1", "trials_html", True),
        Request("drug", page=7),
        Request("absent"),
    ]
    expected = []
    for request_no, request in enumerate(requests, 1):
        view = sorted(
            display.catalog_view(
                display.search_rows(catalog_df, request.search)
            ).collect()
        )
        view.sort(
            key=lambda row: re.sub("<[^>]*>", "", row[request.sort_by] or "").lower(),
            reverse=request.descending,
        )
        ranked_rows = (
            (request_no, i + 1, i // 8, len(view), *row) for i, row in enumerate(view)
        )
        expected += [row for row in ranked_rows if request.page in (None, row[2])]
    columns = (
        "request_no",
        "place",
        "page_no",
        "n_matches",
        "row_ord",
        *display.VIEW_COLUMNS,
    )
    for serving_copy in (inline_copy, block_copy):
        assert rows(
            serving_copy.with_link_cells(serving_copy.place(requests, 8)), *columns
        ) == to_multiset(*expected)


def test_page_with_link_blocks_includes_all_links_and_rows(catalogs):
    catalog_df, _, block_copy = catalogs
    page_df = block_copy.with_link_blocks(
        block_copy.place([Request("", "n_links", True, 0)], 100)
    )
    blocks = defaultdict(list)
    for row in page_df.orderBy("place", "block_no").collect():
        blocks[row.row_ord, row.n_links].append(row.trials_html)
    cells = collect_as_dict(catalog_df, "row_ord", "trials_html")
    link_counts = sorted(
        ((row_ord, (cell or "").count("<a ")) for row_ord, cell in cells.items()),
        key=lambda key: key[0],
    )
    assert list(blocks) == sorted(link_counts, key=lambda key: -key[1])
    assert {
        row_ord: ", ".join(parts) if n_links else parts[0]
        for (row_ord, n_links), parts in blocks.items()
    } == cells
    assert len(blocks[1, 300]) > 30 and blocks[6, 0] == [None]


def test_pagination_does_not_read_links_and_link_fetch_does_not_sort(spark, catalogs):
    _, inline_copy, _ = catalogs
    with stored_plans(spark) as plans:
        paginated_df = inline_copy.place(
            [Request("nct", "mechanism"), Request("alphavir trial", page=0)], 1
        )
    assert plans and not any("trials_html" in plan for plan in plans)
    fetch_plan = get_physical_plan(
        inline_copy.with_link_blocks(paginated_df.filter("request_no = 2"))
    )
    assert "Sort" not in fetch_plan and re.search(
        r"PartitionFilters: \[.*shelf#\d+ = \d+", fetch_plan
    )


def test_rejects_invalid_requests_and_incomplete_published_catalogs(
    spark, catalogs, tmp_path
):
    catalog_df, inline_copy, _ = catalogs
    with pytest.raises(ValueError, match=", ".join(SORTABLE_COLUMNS)):
        inline_copy.place([Request(sort_by="notes")], 25)
    with pytest.raises(ValueError, match="positive"):
        inline_copy.place([Request()], 0)
    publish(
        spark,
        tmp_path,
        {"catalog": lambda path: write_tsv(catalog_df.drop("trials_html"), path)},
    )
    with pytest.raises(MissingColumnError, match="trials_html"):
        ReadingCopy.of(spark, tmp_path)


def test_serving_copy_is_cached_per_run_and_rebuilt_after_refresh(spark, tmp_path):
    def fetch_page_rows():
        page_df = browse.browse_catalog_in_blocks(
            spark, "nowhere", tmp_path / "out", search="t1"
        )
        return rows(page_df, "compound_name", "n_links", "trials_html")

    compounds = [{"compound_name": "Alphavir", "other_names": "Alfa"}]
    trials = [{"raw_id": "T1", "drugs": "Alphavir"}, {"raw_id": "T2", "drugs": "ALFA"}]
    data_dir = write_tables(tmp_path / "in", compounds=compounds, trials=trials)
    refresh.refresh_catalog_in_blocks(spark, data_dir, tmp_path / "out")
    copy_dir = ReadingCopy.of(spark, tmp_path / "out").folder
    assert (
        fetch_page_rows() == to_multiset(("Alphavir", 1, "T1"))
        and ReadingCopy.of(spark, tmp_path / "out").folder == copy_dir
    )
    pinned_run = get_current_run(spark, tmp_path / "out")
    refresh.refresh_catalog_canonical(
        spark, data_dir, tmp_path / "out", links_in_blocks=True
    )
    assert (
        fetch_page_rows() == to_multiset(("Alphavir", 2, "T1, T2"))
        and ReadingCopy.of(spark, pinned_run).folder == copy_dir
    )
