"""Test job output files, including after reruns and failures."""

import json
import logging
from collections import defaultdict
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.support import (
    to_multiset,
    collect_as_dict,
    published,
    read_delimited,
    rows,
    settings,
    run_reference_sql,
    write_tables,
)
from trialweave import cli, workspace
from trialweave.plans.feed.cleaning import drop_empty_columns
from trialweave.plans.intake.loads import load_feed_files
from trialweave.plans.publishing.refresh import missing_report, refresh_catalog
from trialweave.plans.publishing.update import run_data_update
from trialweave.plans.records.contents import export_intervention_table
from trialweave.plans.records.fetches import pending_fetches


def read_data_rows(folder, delimiter="\t", header=None):
    parts = read_delimited(folder, delimiter)
    if header is not None:
        assert all(part[0] == header for part in parts)
    return [line for part in parts for line in part[header is not None :]]


def test_refresh_replaces_published_catalog(spark, awkward_dir, tmp_path):
    old_data_dir = write_tables(
        tmp_path / "earlier", compounds=[{"compound_name": "Obsolete"}]
    )
    refresh_catalog(spark, old_data_dir, tmp_path / "out")
    result = refresh_catalog(spark, awkward_dir, tmp_path / "out")
    expected = [
        ["" if value is None else str(value) for value in row]
        for row in result.collect()
    ]
    assert sorted(
        read_data_rows(published(tmp_path / "out") / "catalog", header=result.columns)
    ) == sorted(expected)


def test_published_link_blocks_concatenate_to_full_trials_html(
    spark, command, awkward_dir, tmp_path
):
    path_args = (
        "--input",
        awkward_dir,
        "--output",
        tmp_path,
        "--save",
        tmp_path / "totals",
    )
    assert command("run_data_update", "--links-in-blocks", *path_args) == 0
    header = ["compound_name", "block", "n_mentions", "trials_html"]
    blocks = read_data_rows(published(tmp_path) / "trial_links", header=header)
    links_by_compound = defaultdict(list)
    for name, _, _, links in sorted(blocks, key=lambda line: int(line[1])):
        links_by_compound[name].append(links)
    expected = collect_as_dict(
        refresh_catalog(spark, awkward_dir).dropna(subset="trials_html"),
        "compound_name",
        "trials_html",
    )
    assert {
        name: ", ".join(parts) for name, parts in links_by_compound.items()
    } == expected
    assert len(blocks) > len(expected)
    assert rows(spark.read.parquet(str(tmp_path / "totals"))) == run_reference_sql(
        run_data_update, awkward_dir
    )


def test_missing_report_is_sorted_across_part_files(spark, awkward_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = missing_report(spark, awkward_dir, tmp_path)
    assert len(read_delimited(published(tmp_path) / "missing")) > 1
    expected = sorted([row.drug, row.pubchem] for row in result.collect())
    assert (
        read_data_rows(published(tmp_path) / "missing", header=["Drugs", "Pubchem"])
        == expected
    )


def test_intervention_export_preserves_list_order_and_reports_unreadable_fetches(
    spark, awkward_dir, tmp_path
):
    export_intervention_table(spark, awkward_dir, tmp_path)
    assert [
        (code, json.loads(pairs))
        for code, pairs in read_data_rows(published(tmp_path) / "interventions", ",")
    ] == [
        ("NCT03", [[None, None]]),
        (
            "NCT01",
            [[" Alphavir", "d"], ["inner β", "d"], [None, None], [" Alphavir", "d"]],
        ),
    ]
    assert rows(
        spark.read.parquet(str(published(tmp_path) / "unreadable")),
        "fetch_id",
        "doc_state",
    ) == to_multiset(
        (4, "malformed"), (6, "empty"), (7, "empty"), (8, "malformed"), (9, "malformed")
    )


def test_pending_codes_are_written_verbatim(spark, awkward_dir, tmp_path):
    pending_fetches(spark, awkward_dir, tmp_path)
    assert read_data_rows(published(tmp_path) / "pending", ",") == [
        [" NCT02"],
        ["NCT04"],
        ["NCT05"],
    ]


def test_published_feed_drops_only_empty_column(spark, awkward_dir, tmp_path):
    drop_empty_columns(spark, awkward_dir, tmp_path)
    output_df, input_df = map(
        spark.read.parquet,
        (f"{published(tmp_path)}/trials", f"{awkward_dir}/trials.parquet"),
    )
    assert rows(output_df) == rows(input_df.drop("unnamed"))


def test_load_logs_encoding_fallbacks_and_quarantines_invalid_rows(
    spark, awkward_dir, tmp_path, caplog
):
    load_feed_files(spark, awkward_dir, tmp_path)
    assert "feed/latin.txt" in caplog.text
    quarantined = spark.read.parquet(str(published(tmp_path) / "quarantine")).filter(
        "file_path RLIKE 'windows|empty'"
    )
    assert rows(quarantined, "line_no", "reason") == to_multiset(
        (6, "more fields than the header"), (1, "file lacks ID, Drugs, Type, Ctl, MA")
    )


def test_encoding_fallback_is_logged_once_per_file(spark, tmp_path, caplog):
    # Synthetic feed files, each containing a byte that is undefined in windows-1252.
    files = [(f"feed/{i}.txt", awkward.MAY, b"ID\n\x81") for i in range(50)]
    load_feed_files(spark, write_tables(tmp_path, feed_files=files))
    assert all(caplog.text.count(path) == 1 for path, _, _ in files)


@pytest.fixture
def command(spark, monkeypatch, caplog):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    caplog.set_level(logging.INFO, "trialweave")
    return lambda *args: cli.main([str(arg) for arg in args])


def test_update_command_writes_both_outputs_and_logs_audits(
    spark, command, awkward_dir, tmp_path, caplog
):
    out = tmp_path / "out"
    assert (
        command(
            "run_data_update",
            "--input",
            awkward_dir,
            "--output",
            out,
            "--save",
            tmp_path / "totals",
        )
        == 0
    )
    totals = dict(spark.read.parquet(str(tmp_path / "totals")).collect())
    report = read_data_rows(published(out) / "missing", header=["Drugs", "Pubchem"])
    catalog = [
        line for part in read_delimited(published(out) / "catalog") for line in part[1:]
    ]
    assert report == sorted(report)
    assert (totals["report_rows"], totals["report_rows_with_ids"]) == (
        len(report),
        sum(ids != "" for _, ids in report),
    )
    assert totals["catalog_rows"] == len(catalog)
    assert totals["catalog_rows_with_trials"] == sum(line[-1] != "" for line in catalog)
    assert all(
        text in caplog.text
        for text in (
            "trial_url",
            "PLASMA|Plasma|plasma",
            "n_joined",
            "Drug Repurposing",
        )
    )


@pytest.mark.parametrize(
    ("table", "column"), [("compounds", "drug_status"), ("name_registry", "cid")]
)
def test_update_command_writes_nothing_if_required_column_is_missing(
    command, tmp_path, capsys, table, column
):
    path = f"{write_tables(tmp_path / 'in', **awkward.TABLES)}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    assert (
        command(
            "run_data_update", "--input", tmp_path / "in", "--output", tmp_path / "out"
        )
        == 1
    )
    assert f"{table} lacks required column(s) {column}" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_job_parameters_are_exposed_as_cli_options(command, awkward_dir, capsys):
    assert command("sorted_page", "--input", awkward_dir, "--page", 0, "--size", 1) == 0
    assert (
        command(
            "filter_contains_any", "--input", awkward_dir, "--needles", "ISR5", "ISR6"
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "Padded" in stdout and "ISR6" in stdout and "ISR-14" not in stdout


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_session("yarn"))
    assert workspace.get_shared_folder(make_fake_session("local[2]"))
