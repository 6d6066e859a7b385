"""Tests for reading files listed in a DataFrame, whole or in splits, and for streaming only their paths."""

import random

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import to_multiset, rows, settings
from tests.test_sources import write_landing_files
from trialweave.plans.intake.checks import check_feed_encoding
from trialweave.schema import FEED_COLUMNS
from trialweave.sources.entries import read_splits, read_whole_files
from trialweave.sources.feed import summarize_file_loads, parse_feed
from trialweave.sources.landing import LandingFolder
from trialweave.sources.lines import accepted, get_quarantined_lines, scan_clean_lines
from trialweave.sources.store import TableStore
from trialweave.streaming.feed import stream_feed_files


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_split_reads_match_whole_file_for_any_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    contents = [b"", b"\n", b"a", b"\xef\xbb\xbfa\n", b"x" * 300 + b"\ny"]
    contents += [
        bytes(rng.choices(b"ab\x96\r\n\n", k=rng.randrange(60))) for _ in range(20)
    ]
    files = [
        (f"_{index} +%20", awkward.MAY, content)
        for index, content in enumerate(contents)
    ]
    entries_df = LandingFolder(
        spark, write_landing_files(tmp_path / "in box", files)
    ).unscanned.entries
    actual = {name: [] for name, _, _ in files}
    for line in sorted(
        read_splits(entries_df, split_bytes, 4).collect(),
        key=lambda row: (row.split, row.serial),
    ):
        actual[line.file_path].append(line.content)
    assert actual == {
        name: content.removesuffix(b"\n").split(b"\n") if content else []
        for name, _, content in files
    }
    assert rows(read_whole_files(entries_df), "file_path", "content") == to_multiset(
        *((name, content) for name, _, content in files)
    )


def test_oversized_hidden_file_is_split_across_partitions(spark, tmp_path):
    content = "".join(f"{line_no}\n" for line_no in range(1, 500_001))
    folder = LandingFolder(
        spark,
        write_landing_files(
            tmp_path, [("_export", awkward.MAY, content), ("plain", awkward.MAY, "1")]
        ),
    )
    lines_df = folder.split_lines(folder.workload.outsized_above)
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 2
    has_correct_line_no = (F.col("line") == F.col("line_no").cast("string")).alias(
        "is_placed"
    )
    assert rows(
        scan_clean_lines(folder).groupBy(has_correct_line_no).count()
    ) == to_multiset((True, 500_001))


def test_detects_encoding_of_oversized_files_from_splits(
    spark, tmp_path, empty_dir, monkeypatch
):
    # These corrupt files are synthetic test data.
    rng = random.Random(0)
    fragments = [
        b"a",
        b"\r",
        b"\n",
        b"\r\n",
        "é".encode(),
        "😀".encode(),
        b"\xc3",
        b"\x81",
    ]
    contents = [
        b"".join(rng.choices(fragments, [30] * 6 + [1, 1], k=rng.randrange(150)))
        for _ in range(40)
    ]
    landing_dir = write_landing_files(
        tmp_path,
        [
            ("_" * (index % 2) + str(index), awkward.MAY, content)
            for index, content in enumerate(contents)
        ],
    )
    expected = rows(check_feed_encoding(spark, empty_dir, landing_dir))
    monkeypatch.setattr("trialweave.sources.landing.WHOLE_FILE_BYTES", (20, 20))
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "20"}):
        assert rows(check_feed_encoding(spark, empty_dir, landing_dir)) == expected


def test_stream_ingests_files_exceeding_binary_file_max_length(
    spark, tmp_path, empty_dir, monkeypatch
):
    hidden_files = [
        (f"_again/{index}", *rest)
        for index, (_, *rest) in enumerate(awkward.FEED_FILES)
    ]
    landing_dir = write_landing_files(
        tmp_path / "in box+", [*awkward.FEED_FILES, *hidden_files]
    )
    batch_df = parse_feed(LandingFolder(spark, landing_dir)).cache()
    expected_summary = rows(summarize_file_loads(batch_df))
    monkeypatch.setattr("trialweave.sources.landing.WHOLE_FILE_BYTES", (60, 60))
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
        assert (
            rows(
                stream_feed_files(
                    spark, empty_dir, str(tmp_path / "store"), landing_dir
                )
            )
            == expected_summary
        )
    store = TableStore(spark, tmp_path / "store")
    assert rows(store.read("trials")) == rows(
        accepted(batch_df, "file_path", "line_no", *FEED_COLUMNS)
    )
    assert rows(store.read("quarantine")) == rows(get_quarantined_lines(batch_df))
