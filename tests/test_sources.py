"""Test the source readers against files and directories on disk. The corrupt files are synthetic."""

import os
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    to_multiset,
    collect_as_dict,
    read_delimited,
    rows,
    settings,
    write_tables,
)
from trialweave.plans.intake.checks import check_feed_encoding, check_file_headers
from trialweave.plans.steps import files as steps
from trialweave.sources import delimited, sinks
from trialweave.sources.archive import RestoredArchive
from trialweave.sources.feed import (
    summarize_file_loads,
    parse_feed,
    raw_headers,
    scan_raw_delimited,
)
from trialweave.sources.landing import LandingFolder
from trialweave.sources.lines import accepted, get_quarantined_lines, scan_clean_lines
from trialweave.sources.lists import parse_ignore_lists
from trialweave.sources.sheets import parse_sheets
from trialweave.sources.tables import Tables


def write_landing_files(folder, files):
    for name, landed_at, content in files:
        path = folder / name.removeprefix("../")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        os.utime(path, (landed_at.timestamp(),) * 2)
    return str(folder)


def test_landing_folder_returns_relative_paths_timestamps_and_empty_files(
    spark, tmp_path
):
    files = [
        ("a b+%20.txt", awkward.MARCH, b"\x96"),
        ("deep/er/c.txt", awkward.MAY, b"c"),
        ("none", awkward.MAY, b""),
    ]
    folder = LandingFolder(spark, write_landing_files(tmp_path / "in box", files))
    assert rows(folder.files()) == to_multiset(*files[:2], ("none", None, b""))


def test_restored_archive_round_trips(spark, awkward_dir):
    archive_df = Tables(spark, awkward_dir).feed_files
    assert rows(RestoredArchive(archive_df).files()) == rows(archive_df)


def test_encoding_is_detected_per_feed_file(spark, awkward_dir):
    parsed_df = parse_feed(Tables(spark, awkward_dir).feed_files).cache()
    titles = collect_as_dict(
        accepted(parsed_df.filter("line_no = 2"), "file_path", "title"),
        "file_path",
        "title",
    )
    assert titles["feed/windows.txt"] == 'A "quoted" \N{EN DASH} title'
    assert titles["feed/latin.txt"] == "x\x96y"
    assert rows(
        summarize_file_loads(parsed_df).filter(
            "file_path RLIKE 'windows|latin|empty|error'"
        )
    ) == to_multiset(
        ("feed/windows.txt", "windows-1252", True, 4, 1),
        ("feed/latin.txt", "latin1", True, 2, 0),
        ("feed/empty.txt", "windows-1252", False, 0, 0),
        ("feed/error.txt", "windows-1252", False, 0, 2),
    )


def test_invalid_sheet_lines_are_quarantined_with_reason(spark, awkward_dir):
    quarantined_df = get_quarantined_lines(
        parse_sheets(Tables(spark, awkward_dir).sheet_files)
    ).filter("line_no > 4")
    assert rows(quarantined_df, "file_path", "line_no", "reason") == to_multiset(
        ("sheet/a.csv", 10, "broken quoting"),
        ("sheet/a.csv", 11, "broken quoting"),
        ("sheet/a.csv", 12, "more fields than the header"),
        ("sheet/renamed.csv", 5, "file lacks Other names"),
    )


@pytest.mark.parametrize(
    ("parse", "files"),
    [
        (parse_feed, awkward.FEED_FILES),
        (scan_raw_delimited, awkward.FEED_FILES),
        (raw_headers, awkward.FEED_FILES),
        (parse_sheets, awkward.SHEET_FILES),
        (scan_clean_lines, awkward.SHEET_FILES),
    ],
)
def test_split_reads_of_oversized_files_match_whole_file_reads(
    spark, tmp_path, monkeypatch, parse, files
):
    folder = LandingFolder(spark, write_landing_files(tmp_path, files))
    expected = rows(parse(folder))
    monkeypatch.setattr("trialweave.sources.landing.WHOLE_FILE_BYTES", (60, 60))
    monkeypatch.setattr("trialweave.sources.lines._RUN_LINES", 2)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "50",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert folder.split_lines(60).select("split").distinct().count() > 2
        assert rows(parse(folder)) == expected
    assert rows(parse(folder.files())) == expected


@pytest.mark.parametrize("n_lines", [10, 120_000], ids=["small", "outsized"])
@pytest.mark.parametrize(("ending", "last"), [(b"\r", "last\r"), (b"\r\n", "last")])
def test_bom_and_final_line_ending_handling_is_independent_of_file_size(
    spark, tmp_path, n_lines, ending, last
):
    content = (
        b"\xef\xbb\xbfID\tDrugs\tType\tCtl\tMA\n"
        + b"T1\tAlphavir\n" * n_lines
        + b"last"
        + ending
    )
    folder = LandingFolder(
        spark, write_landing_files(tmp_path, [("marked.txt", awkward.MAY, content)])
    )
    assert (folder.workload.outsized_above is not None) == (n_lines > 10)
    assert rows(summarize_file_loads(parse_feed(folder))) == to_multiset(
        ("marked.txt", "windows-1252", False, 0, n_lines + 1)
    )
    assert rows(
        parse_ignore_lists(folder).filter(F.col("line_no") > n_lines + 1), "drug"
    ) == to_multiset((last,))


def test_skips_only_metadata_and_temporary_files(spark, tmp_path):
    data_files = [
        (name, awkward.MAY, b"x")
        for name in ("plain", "_x", ".x", "_dir/deep/y", "dir/_z")
    ]
    skipped_files = [
        (name, awkward.MAY, b"x")
        for name in ("_SUCCESS", ".other.crc", "_temporary/y", "y._COPYING_", ".y.tmp")
    ]
    assert rows(
        LandingFolder(
            spark, write_landing_files(tmp_path, data_files + skipped_files)
        ).files()
    ) == to_multiset(*data_files)


def test_plain_scans_preserve_all_records(spark, tmp_path):
    ignore_list = "Drugs\tReason\nNA\tkeep me\nBare\na\tb\tc\n"
    sheet = "\n\n\nPage,Compound Name,Clinical name,Other names,Drug Status\n1,NA,,,Approved\n"
    data_dir = write_tables(
        tmp_path,
        list_files=[("a", "ignore", ignore_list)],
        sheet_files=[("b", awkward.MAY, sheet)],
    )
    assert rows(steps.scan_delimited(spark, data_dir)) == to_multiset(
        (None, "keep me", None, None),
        ("Bare", None, None, None),
        (None, None, "more than two fields", "a\tb\tc"),
    )
    assert rows(
        steps.scan_catalog(spark, data_dir), "compound_name", "drug_status"
    ) == to_multiset((None, "Approved"))


def test_plain_scan_reads_files_spark_treats_as_hidden(spark, awkward_dir, tmp_path):
    names = ("list.tsv", "_late.tsv", ".draft.tsv", "_old/list.tsv")
    files = [
        (name, awkward.MAY, f"Drugs\tReason\nPlasma\t{name}\n")
        for name in (*names, ".a.tmp")
    ]
    result_df = steps.scan_delimited(
        spark,
        awkward_dir,
        write_landing_files(tmp_path, [*files, ("empty.tsv", awkward.MAY, b"")]),
    )
    assert rows(result_df) == to_multiset(
        *(("Plasma", name, None, None) for name in names)
    )


def test_small_files_are_packed_into_one_partition_per_core(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    files = [(f"{i}.txt", awkward.MAY, b"x") for i in range(100 * n_cores)]
    files_df = LandingFolder(spark, write_landing_files(tmp_path, files)).files()
    partition_counts = rows(files_df, F.spark_partition_id())
    assert (len(partition_counts), partition_counts.total()) == (n_cores, len(files))


def test_check_results_match_for_landing_folder_and_archive(
    spark, awkward_dir, tmp_path
):
    feed_dir = write_landing_files(tmp_path / "feeds", awkward.FEED_FILES)
    sheet_dir = write_landing_files(tmp_path / "sheets", awkward.SHEET_FILES)
    for job, folders in [
        (check_feed_encoding, [feed_dir]),
        (check_file_headers, [feed_dir, sheet_dir]),
    ]:
        landing_df = job(spark, awkward_dir, *folders)
        archive_df = job(spark, awkward_dir)
        assert rows(landing_df.drop("file_path")) == rows(archive_df.drop("file_path"))


def test_delimited_scan_pads_short_lines_and_reads_null_tokens(spark, tmp_path):
    (tmp_path / "list.tsv").write_text("Drugs\tReason.1\nPlasma\tN/A\nBare\nNA\t007\n")
    assert rows(delimited.scan_delimited(spark, str(tmp_path))) == to_multiset(
        ("Plasma", None), ("Bare", None), (None, "007")
    )


def test_catalog_scan_keeps_ids_as_strings_and_parses_lists(spark, tmp_path):
    (tmp_path / "master.csv").write_text(
        'Id,Rank,Names,Notes\n00123,1,"NA, b,","two\nlines"\n7,2,,NA\n'
    )
    catalog_df = delimited.scan_catalog(
        spark, str(tmp_path), string_cols=["Id"], list_cols=["Names"]
    )
    assert rows(catalog_df) == to_multiset(
        ("00123", 1, ("NA", "b"), "two\nlines"), ("7", 2, (), None)
    )


def test_tsv_output_round_trips_with_both_parsers(spark, tmp_path):
    values = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product('a "\\\t\r\né', repeat=length)
    ]
    records = [(value, value) for value in [*values, "NA", "00123", "#"]]
    df = spark.createDataFrame([*records, ("x", ""), ("y", None)], "a string, b string")
    sinks.write_tsv(df, str(tmp_path / "out"))
    assert rows(
        delimited.read_delimited_export(spark, str(tmp_path / "out"), df.schema)
    ) == to_multiset(*records, ("x", None), ("y", None))
    lines = [
        tuple(line) for part in read_delimited(tmp_path / "out") for line in part[1:]
    ]
    assert to_multiset(*lines) == to_multiset(*records, ("x", ""), ("y", ""))
