"""End-to-end tests from raw files to published outputs and their consumers. All input files are synthetic."""

import json
import logging
from collections import defaultdict

import pytest

from tests.awkward import APRIL, MARCH, MAY
from tests.support import (
    to_multiset,
    link,
    collect_as_dict,
    get_physical_plan,
    published,
    read_delimited,
    rows,
    settings,
    write_tables,
)
from tests.test_sources import write_landing_files
from trialweave import cli
from trialweave.operators import enrich
from trialweave.plans.publishing import refresh
from trialweave.plans.publishing.browse import browse_published_catalog
from trialweave.plans.publishing.changes import preview_update_changes
from trialweave.plans.publishing.view import catalog_view
from trialweave.plans.records.contents import run_interventions_from_files
from trialweave.schema import MissingColumnError
from trialweave.sources.tables import Tables

FEED_HEADER = "ID\tDrugs\tType\tCtl\tMA\tPosted\n"
SHEET_HEADER = "\n\n\nPage,Compound Name,Clinical name,Other names,Drug Status\n"


def records(table_dir):
    return [
        dict(zip(part[0], row))
        for part in read_delimited(table_dir)
        for row in part[1:]
    ]


def test_cli_update_publishes_catalog_and_missing_names_from_raw_files(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    caplog.set_level(logging.INFO, "trialweave")
    feeds = [
        ("a.txt", MAY, FEED_HEADER + "T2\tAlphavri, Novelin, Plasma, alfa\tCell\n"),
        ("b.txt", MARCH, FEED_HEADER.encode() + b"T1\tAlphavir, plasma\t\x81\n"),
        ("c.txt", MARCH, "Code\tDrugs\nT3\tRejected\n"),
    ]
    sheets = [
        ("a.csv", MAY, SHEET_HEADER + "1,Betamab\n"),
        ("b.csv", APRIL, SHEET_HEADER + "1,Alphavir,Alfa,,Old\n"),
    ]
    lookups = {
        "corrections": [("Alphavri", "Alphavir")],
        "name_registry": [("NOVELIN", "7", 2), ("novelin", "9", 1)],
    }
    options = {
        "--input": write_tables(tmp_path / "in", **lookups),
        "--feed-dir": write_landing_files(tmp_path / "feeds", feeds),
        "--sheet-dir": write_landing_files(tmp_path / "sheets", sheets),
        "--ignore-dir": write_landing_files(
            tmp_path / "lists",
            [("a.tsv", MAY, "Drugs\tReason\nPlasma\nNovelin\ta\tb\n")],
        ),
        "--output": tmp_path / "out",
        "--save": tmp_path / "result",
    }
    assert (
        cli.main(
            [
                "run_update_from_files",
                *(str(arg) for option in options.items() for arg in option),
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == to_multiset(
        ("catalog", 1, "Alphavir", None, "Covid trial, Old", "T1, T2"),
        ("catalog", 2, "Betamab", None, "", None),
        ("missing", 1, "Novelin", "9,7", None, None),
        ("missing", 2, "plasma", "", None, None),
    )
    run_dir = published(tmp_path / "out")
    assert [row["compound_name"] for row in records(run_dir / "catalog")] == [
        "Alphavir",
        "Betamab",
    ]
    assert [tuple(row.values()) for row in records(run_dir / "missing")] == [
        ("Novelin", "9,7"),
        ("plasma", ""),
    ]
    assert (
        spark.read.parquet(str(run_dir / "ignore_quarantine")).first().reason
        == "more than two fields"
    )
    assert all(
        fragment in caplog.text
        for fragment in (
            "b.txt is not windows-1252",
            "trial_url",
            "Plasma|plasma",
            "Cell",
        )
    )


def test_interventions_have_one_row_per_trial_in_first_listed_order(spark, tmp_path):
    def make_record(fetch_id, trial_code, drug_name):
        return (
            fetch_id,
            trial_code,
            MAY,
            json.dumps({"InterventionType": "Drug", "InterventionName": drug_name}),
        )

    study_records = [
        make_record(1, "NCT01", "one"),
        make_record(2, "NCT02", "two"),
        (3, "NCT03", MAY, "{"),
    ]
    list_dir = write_landing_files(
        tmp_path / "lists",
        [("b.csv", MARCH, "NCT01\nNCT02\n"), ("a.csv", MAY, "NCT03\nISR1\nNCT02,x\n")],
    )
    result_df = run_interventions_from_files(
        spark,
        write_tables(tmp_path / "in", study_records=study_records),
        tmp_path,
        list_dir,
    )
    assert rows(result_df) == to_multiset(
        ("NCT02", 0, 1, "a.csv", 3, "two", None),
        ("NCT01", 0, 2, "b.csv", 1, "one", None),
    )
    csv_rows = [
        row
        for part in read_delimited(published(tmp_path) / "interventions", ",")
        for row in part
    ]
    assert csv_rows == [["NCT02", '[["two",null]]'], ["NCT01", '[["one",null]]']]


def test_browse_searches_sorts_and_paginates_without_input_tables(spark, tmp_path):
    mechanisms = ["b", "<i>C</i>", None, "B", "a"]
    compounds = [
        {"compound_name": f"Drug{n}", "mechanism": text}
        for n, text in enumerate(mechanisms, 1)
    ]
    trials = [{"raw_id": link("NCT01"), "drugs": "Drug1, Drug2, Drug3, Drug4"}]
    refresh.refresh_catalog(
        spark,
        write_tables(tmp_path / "in", compounds=compounds, trials=trials),
        tmp_path / "out",
    )

    def browse(**options):
        result_df = browse_published_catalog(
            spark, "nowhere", tmp_path / "out", sort_by="mechanism", **options
        )
        return sorted(rows(result_df, "place", "page_no", "n_matches", "compound_name"))

    assert browse(search="nct01 COVID", descending=True, size=3) == [
        (1, 0, 4, "Drug2"),
        (2, 0, 4, "Drug1"),
        (3, 0, 4, "Drug4"),
        (4, 1, 4, "Drug3"),
    ]
    assert browse(page=1, size=2) == [(3, 1, 5, "Drug1"), (4, 1, 5, "Drug4")]


def test_browse_adds_missing_row_numbers_and_rejects_missing_required_columns(
    spark, awkward_dir, tmp_path
):
    n_rows = refresh.refresh_catalog_from_files(spark, awkward_dir, tmp_path).count()
    result_df = browse_published_catalog(spark, "nowhere", tmp_path, search="")
    assert rows(result_df, "row_ord") == rows(spark.range(1, n_rows + 1))
    (tmp_path / "cut.tsv").write_text("row_ord\tcompound_name\n1\tAlphavir\n")
    with pytest.raises(
        MissingColumnError,
        match="published catalog .* lacks required column.* clinical_name",
    ):
        browse_published_catalog(spark, "nowhere", tmp_path / "cut.tsv")


def test_preview_lists_pending_additions_and_removals(spark, tmp_path):
    base_tables = {
        "trials": [
            {"raw_id": "T1", "drugs": "Alphavir", "posted_at": MARCH},
            {"raw_id": "T2", "drugs": "Betamab, Novelin", "posted_at": MARCH},
            {"raw_id": "T3", "drugs": "Novelin", "posted_at": MAY},
        ],
        "compounds": [
            {"compound_name": "Alphavir", "drug_status": "Approved"},
            {"compound_name": "Betamab"},
        ],
        "name_registry": [("unheard", "5", 1)],
    }
    revisions = {"T1": "Unheard", "T2": "Novelin, Betamab, Betamab", "T3": "Too late"}
    feed = FEED_HEADER + "".join(
        f"{code}\t{drugs}\t\t\t\t2020-04-01T00:00:00Z\n"
        for code, drugs in revisions.items()
    )
    new_files = {
        "feed_files": [("a", MAY, feed.encode())],
        "sheet_files": [("b", MAY, SHEET_HEADER + "1,Novelin\n")],
    }
    assert rows(
        preview_update_changes(
            spark, write_tables(tmp_path / "a", **base_tables, **new_files)
        )
    ) == to_multiset(
        ("status", "Alphavir", "Covid trial, Approved", "removed"),
        ("status", "Alphavir", "Approved", "added"),
        ("status", "Novelin", "Covid trial", "added"),
        ("trial", "Alphavir", "T1", "removed"),
        ("trial", "Novelin", "T2", "added"),
        ("trial", "Novelin", "T3", "added"),
        ("missing", "Novelin", "", "removed"),
        ("missing", "Unheard", "5", "added"),
    )
    assert preview_update_changes(
        spark, write_tables(tmp_path / "b", **base_tables)
    ).isEmpty()


@pytest.mark.parametrize(
    ("job", "key", "whole", "blocked"),
    [
        (refresh.refresh_catalog_canonical, "row_ord", {}, {"links_in_blocks": True}),
        (
            refresh.refresh_catalog_from_files,
            "compound_name",
            {},
            {"links_in_blocks": True},
        ),
        (refresh.refresh_merged_catalog, "compound_name", {"whole_lists": True}, {}),
    ],
)
def test_concatenated_link_blocks_match_full_link_lists(
    spark, awkward_dir, tmp_path, monkeypatch, job, key, whole, blocked
):
    monkeypatch.setattr("trialweave.operators.ordering.BLOCK_BITS", 2)
    full_df = job(spark, awkward_dir, **whole)
    chunked_df = job(spark, awkward_dir, tmp_path, **blocked)
    assert rows(chunked_df.drop("n_mentions", "n_links")) == rows(
        full_df.drop("trials_html")
    )
    blocks_by_key = defaultdict(list)
    for row in sorted(
        records(published(tmp_path) / "trial_links"), key=lambda row: int(row["block"])
    ):
        blocks_by_key[row[key]].append(row["trials_html"])
    expected = collect_as_dict(
        full_df.dropna(subset="trials_html"), full_df[key].cast("string"), "trials_html"
    )
    assert {
        row_key: ", ".join(blocks) for row_key, blocks in blocks_by_key.items()
    } == expected


def test_link_block_spans_multiple_feed_files(spark, tmp_path):
    feeds = [
        (f"{i:02d}", MAY, f"{FEED_HEADER}T{i}\tAlphavir\n".encode()) for i in range(30)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        feed_files=feeds,
        sheet_files=[("a", MAY, SHEET_HEADER + "1,Alphavir\n")],
    )
    refresh.refresh_catalog_from_files(spark, data_dir, tmp_path, links_in_blocks=True)
    (block,) = records(published(tmp_path) / "trial_links")
    assert block["trials_html"] == ", ".join(f"T{i}" for i in range(30))


def test_catalog_view_can_write_links_to_separate_table(spark, awkward_dir, tmp_path):
    chunked_df = catalog_view(spark, awkward_dir, tmp_path, links_in_blocks=True)
    full_df = catalog_view(spark, awkward_dir)
    assert rows(chunked_df.drop("trials_html")) == rows(full_df.drop("trials_html"))
    linked_compounds = rows(
        spark.read.parquet(str(published(tmp_path) / "trial_links")), "compound_name"
    )
    assert set(linked_compounds) == set(
        rows(full_df.dropna(subset="trials_html").fillna(""), "compound_name")
    )


@pytest.mark.parametrize("match", ["exact", "canonical"])
def test_link_lists_are_not_shuffled_after_aggregation(spark, awkward_dir, match):
    tables = Tables(spark, awkward_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_lines = get_physical_plan(
            enrich.refresh_catalog(
                tables.trials, tables.compounds, tables.corrections, match
            )
        ).splitlines()
    # Follow each operator's last child from the plan root; this is the branch that builds the link lists.
    operators = [
        line.split("+- ")[-1].split("(")[0].split()[0]
        for line in plan_lines
        if line.lstrip().startswith("+-")
    ]
    assert operators.index("ObjectHashAggregate") < operators.index("Exchange")
