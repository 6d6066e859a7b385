"""Test that record parsing matches Python's csv module for any input split size. Malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, rows
from trialweave.functions.delimited import parse_record_fields
from trialweave.sources.delimited import SOURCE_COLUMN, scan_catalog, scan_delimited
from trialweave.sources.records import RecordScan


def reference_records(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


@pytest.mark.parametrize("split_bytes", [1, 7, 64, 10_000])
def test_quote_and_line_break_parsing_matches_csv_module(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    fragments = [
        "a",
        "é😀",
        " ",
        ",",
        ',"',
        '",',
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        '\n"',
        "\\",
        "\uffff",
    ]
    texts = {
        f"{i}.csv": "".join(rng.choices(fragments, k=rng.randint(0, 150)))
        for i in range(40)
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    records_df = RecordScan(spark, tmp_path, ",", split_bytes=split_bytes).records()
    actual = sorted(
        records_df.select(
            "file_path", "offset", "is_first", parse_record_fields(F.col("record"), ",")
        ).collect()
    )
    assert [(name, is_first, fields) for name, _, is_first, fields in actual] == [
        (name, i == 0, fields)
        for name in sorted(texts)
        for i, fields in enumerate(reference_records(texts[name]))
    ]


def test_large_multiline_csv_is_read_in_parallel(spark, tmp_path):
    rng = random.Random(1)
    notes = [
        "plain",
        'says "no"',
        "two\nlines",
        '7,"looks like",a record\r\n8,too\n',
        ",",
        "\n" * 300,
    ]
    records = [(f"{i:06d}", f"Drug{i}", rng.choice(notes)) for i in range(40_000)]
    records[100] = ("000100", "Verbose", "a note, longer than a split\n" * 4000)
    with open(tmp_path / "master.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([("Id", "Name", "Notes"), *records])
    catalog_df = scan_catalog(spark, tmp_path / "master.csv", split_bytes=50_000)
    assert (catalog_df.columns, rows(catalog_df)) == (
        ["Id", "Name", "Notes"],
        to_multiset(*records),
    )
    partition_counts = rows(catalog_df, F.spark_partition_id())
    assert len(partition_counts) == spark.sparkContext.defaultParallelism
    assert max(partition_counts.values()) < 2 * len(records) / len(partition_counts)


def test_detects_header_after_bom_and_blank_lines_including_compressed_files(
    spark, tmp_path
):
    (tmp_path / "0.csv").write_bytes(b"\r\n")
    (tmp_path / "a.csv").write_bytes(
        b"\xef\xbb\xbf" + b"\n" * 5000 + b'x.y,,n,N\n1,"a\nb"\n2,\xff'
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b'\nx.y,,n,N\n3,"c\nd",4,5,surplus\n')
    )
    df = scan_delimited(
        spark, tmp_path, ",", multi_line=True, with_source=True, split_bytes=16
    )
    assert df.columns == ["x.y", "_c1", "n2", "N3", SOURCE_COLUMN]
    assert rows(
        df.withColumn(SOURCE_COLUMN, F.col(SOURCE_COLUMN).dropFields("record"))
    ) == to_multiset(
        ("1", "a\nb", None, None, ("a.csv", 5012, 2)),
        ("2", "\N{REPLACEMENT CHARACTER}", None, None, ("a.csv", 5020, 2)),
        ("3", "c\nd", "4", "5", ("b.csv.gz", 10, 5)),
    )


def test_unclosed_quote_corrupts_only_one_line_without_multi_line(spark, tmp_path):
    (tmp_path / "list.tsv").write_text('"open\t1\nnext\t2\nbad\ttwo\n')
    df = scan_delimited(
        spark, tmp_path, schema="name string, n int", header=False, split_bytes=5
    )
    assert rows(df) == to_multiset(("open\t1", None), ("next", 2), ("bad", None))


def test_schema_inference_uses_all_values_except_null_tokens(spark, tmp_path):
    (tmp_path / "master.csv").write_text(
        "Id,Whole,Real,Flag,Text,None\n007,1,1,true,1,\n8,NA,2.5e3,False,1a,NA\n"
    )
    catalog_df = scan_catalog(spark, tmp_path, string_cols=["Id"])
    assert [dtype for _, dtype in catalog_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert rows(catalog_df) == to_multiset(
        ("007", 1, 1.0, True, "1", None), ("8", None, 2500.0, False, "1a", None)
    )


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert scan_delimited(spark, tmp_path, schema="a string", multi_line=True).isEmpty()
    with pytest.raises(FileNotFoundError):
        scan_delimited(spark, tmp_path / "absent")
