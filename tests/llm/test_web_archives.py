"""Tests for converting ARC v1 and v2 files to WARC. All crawl data, including corrupt records, is synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, rows
from trialweave.llm import archive_records
from trialweave.llm.web_archives import (
    convert_arc_files,
    list_archives,
    list_captures,
    read_warc_files,
)

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
HEADER_LIKE_PAYLOAD = b"\nhttp://inner.example/ 1.2.3.4 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n\xff\x00"


def record(version, url, content, date="19961104142103", mime="text/html"):
    v2_fields = "200 - - 0 crawl.arc " if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {mime} {v2_fields}{len(content)}\n".encode()
        + content
        + b"\n"
    )


def header(version):
    return record(
        version,
        "filedesc://crawl.arc",
        b"%d 0 Test\nURL and more\n" % version,
        mime="text/plain",
    )


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("old crawl")
    v1_records = [
        header(1),
        record(
            1,
            "http://a.example/two words",
            HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
            date="199701020304",
        ),
        b"a stray line\n",
        record(1, "dns:a.example", b"a.example. 60 IN A 192.0.2.1", mime="text/dns"),
        record(1, "http://a.example/empty", HTTP_HEADERS),
        record(1, "http://a.example/cut", HTTP_HEADERS + b"cut short here")[:-6],
    ]
    v2_records = [
        header(2),
        record(2, "http://b.example/first", HTTP_HEADERS + HEADER_LIKE_PAYLOAD),
        record(2, "http://b.example/empty", HTTP_HEADERS, date="20000101000000"),
        record(2, "http://b.example/long", HTTP_HEADERS + b"x" * 5_000_000),
    ]
    (crawl_dir / "crawl.arc").write_bytes(b"".join(v1_records))
    (crawl_dir / "second run").mkdir()
    (crawl_dir / "second run" / "crawl.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    return list_archives(spark, str(crawl_dir))


def test_converts_all_records_and_deduplicates_payloads_to_earliest_capture(
    spark, crawl, tmp_path
):
    input_df = (
        crawl.union(crawl)
        .union(spark.createDataFrame([(None,)], "path string"))
        .withColumn("offset", F.lit("extra"))
    )
    converted_df = convert_arc_files(input_df, str(tmp_path / "new"))
    assert rows(converted_df.drop("source", "path")) == to_multiset(
        (1, 2, 1, 1, 1), (1, 2, 1, 0, 0)
    )
    records_df = read_warc_files(converted_df)
    assert rows(
        records_df.filter("record_type != 'warcinfo'"),
        "target_uri",
        "record_type",
        "payload",
        "truncated",
    ) == to_multiset(
        ("http://a.example/two%20words", "revisit", b"", False),
        (None, "metadata", b"a stray line\n", False),
        ("dns:a.example", "resource", b"a.example. 60 IN A 192.0.2.1", False),
        ("http://a.example/empty", "response", b"", False),
        ("http://a.example/cut", "response", b"cut short", True),
        ("http://b.example/first", "response", HEADER_LIKE_PAYLOAD, False),
        ("http://b.example/empty", "revisit", b"", False),
        ("http://b.example/long", "response", b"x" * 5_000_000, False),
    )
    records_by_uri = {
        row.target_uri: row for row in records_df.drop("payload").collect()
    }
    original = records_by_uri["http://b.example/first"]
    revisit = records_by_uri["http://a.example/two%20words"]
    assert (revisit.refers_to, revisit.payload_digest) == (
        original.record_id,
        original.payload_digest,
    )
    assert (original.date, revisit.date) == (
        "1996-11-04T14:21:03Z",
        "1997-01-02T03:04:00Z",
    )
    assert revisit.http_head == HTTP_HEADERS.decode()
    assert (
        records_by_uri["http://a.example/empty"].payload_digest
        == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    )
    assert records_df.select("record_id").distinct().count() == 10


def test_random_crawls_match_reference_payload_deduplication(spark, tmp_path):
    rng = random.Random(1)
    payloads = [
        b"",
        HEADER_LIKE_PAYLOAD,
        HTTP_HEADERS,
        b"1 0 looks like a version",
        *(rng.randbytes(n) for n in range(40)),
    ]
    url_prefixes = ("http://a.example/", "filedesc://crawled-")
    pages = [
        (f"{rng.choice(url_prefixes)}{rng.randrange(150):03d}", rng.choice(payloads))
        for _ in range(200)
    ]
    pages += pages[:5]
    (tmp_path / "old").mkdir()
    for index, version in enumerate((1, 2, 1, 2)):
        captures = (
            record(version, url, HTTP_HEADERS + payload)
            for url, payload in pages[index::4]
        )
        (tmp_path / "old" / f"{index}.arc").write_bytes(
            header(version) + b"".join(captures)
        )
    expected, original_urls = [], {}
    for url, payload in sorted(pages):
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_url = original_urls.get(payload)
        expected.append(
            (
                url,
                len(payload),
                digest,
                "revisit" if original_url else "response",
                original_url,
            )
        )
        original_urls.setdefault(payload, url)
    converted_df = convert_arc_files(
        list_archives(spark, f"{tmp_path}/old"), f"{tmp_path}/new", ["target_uri"]
    )
    assert rows(
        list_captures(read_warc_files(converted_df), F.col("target_uri"))
    ) == to_multiset(*expected)


def test_deduplication_order_and_min_revisit_bytes_are_configurable(crawl, tmp_path):
    records_df = read_warc_files(
        convert_arc_files(
            crawl, str(tmp_path / "new"), ["target_uri"], min_revisit_bytes=1
        )
    )
    assert rows(
        records_df.filter("record_type = 'revisit'"), "target_uri"
    ) == to_multiset(("http://b.example/first",))


def test_conversion_is_deterministic(crawl, tmp_path):
    for name in ("one", "other"):
        convert_arc_files(crawl, str(tmp_path / name))
    first, second = (
        {path.name: path.read_bytes() for path in (tmp_path / name).iterdir()}
        for name in ("one", "other")
    )
    assert first == second
    assert all(
        gzip.decompress(content).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in first.values()
    )


def test_reads_concatenated_arc_files_with_mixed_versions():
    arc_bytes = (
        header(2)
        + record(2, "http://a.example/", b"a")
        + header(1)
        + record(1, "http://b.example/", b"b")
    )
    assert [
        arc_record.content
        for arc_record in archive_records.read_arc_records(io.BytesIO(arc_bytes))
    ][1::2] == [b"a", b"b"]


def test_reads_all_gzip_members_and_raises_on_corruption(tmp_path):
    def write_and_read(name, compressed):
        (tmp_path / name).write_bytes(compressed)
        with archive_records.open_archive((tmp_path / name).as_uri()) as stream:
            return [
                arc_record.content
                for arc_record in archive_records.read_arc_records(stream)
            ][1:]

    bodies = [b"%d" % 7**exponent for exponent in range(3000)]
    members = [
        header(1),
        b"",
        *(record(1, "http://a.example/", body) for body in bodies),
    ]
    archive = b"".join(map(gzip.compress, members))
    assert write_and_read("whole", archive) == bodies
    assert write_and_read("empty", b"") == []
    for name, corrupt_archive in {
        "cut": archive[:-20],
        "checksum": archive[:-8] + bytes(4) + archive[-4:],
    }.items():
        with pytest.raises(OSError):
            write_and_read(name, corrupt_archive)


def test_block_digest_mismatch_raises():
    member = gzip.decompress(
        archive_records.build_warc_member({"WARC-Type": "resource"}, b"right", 1)
    )
    with pytest.raises(ValueError, match="digest"):
        list(
            archive_records.read_warc_records(
                io.BytesIO(member.replace(b"right", b"wrong"))
            )
        )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert read_warc_files(
        convert_arc_files(
            spark.createDataFrame([], "path string"), str(tmp_path / "new")
        )
    ).isEmpty()
