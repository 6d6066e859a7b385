"""Convert legacy ARC crawls to deduplicated WARC files, and read WARC files into DataFrames.

Archives are passed as a DataFrame with a ``path`` column, such as the output of ``list_archives``. Each task
streams one file at a time. Deduplication shuffles payload digests, never the payloads themselves.
"""

import posixpath
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.llm import archive_records as records
from trialweave.llm.batches import Columns, map_tasks
from trialweave.llm.files import create_new_folder, creating, repartition_per_file
from trialweave.operators.skew import skew_join
from trialweave.workspace import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 3

_HTTP_RESPONSE = "application/http;msgtype=response"
_RECORD_TYPES = ("warcinfo", "response", "revisit", "resource", "metadata")
_CAPTURE_SCHEMA = (
    "path string, offset long, record_id string, target_uri string, date string, http_head string, "
    "payload_bytes long, payload_digest string"
)
_WARC_SCHEMA = (
    "path string, record_type string, record_id string, target_uri string, date string, refers_to string, "
    "payload_digest string, truncated boolean, http_head string, payload binary"
)

# Target output batch size and estimated per-row overhead, in bytes.
_BATCH_BYTES = 2**22
_ROW_BYTES = 512


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{arc,arc.gz}"
) -> DataFrame:
    """Recursively list the ``path`` of each nonempty file in ``folder`` whose name matches ``pattern``."""
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    ).select("path")


def convert_arc_files(
    archives: DataFrame,
    folder: str,
    order_by: Sequence[Column | str] = ("date",),
    min_revisit_bytes: int = 0,
    compression_level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Convert each ARC file to a WARC file in the new ``folder``, and return one summary row per file.

    Each row has the ARC path as ``source``, the output ``path``, and record counts by type, such as ``n_response``.
    File headers become ``warcinfo`` records, HTTP captures ``response`` and other captures ``resource``.
    Lines outside any record are preserved as ``metadata``, and truncated captures are flagged. Record IDs are
    derived from the file path and record offset, so a retried task writes identical bytes.

    Untruncated HTTP captures with payloads of at least ``min_revisit_bytes`` are deduplicated by payload across all
    files. The first by ``order_by`` stays a response; the rest become ``revisit`` records with their own HTTP headers.
    ``order_by`` may reference ``date``, ``target_uri`` and ``http_head``; ties are broken by path and offset.

    Null paths, duplicate paths and extra columns are ignored. Empty input writes no files.
    Corrupt compressed data raises an error.
    """
    folder = create_new_folder(archives.sparkSession, folder)
    files = materialize(archives.select("path").dropna().distinct())
    captures = materialize(
        map_tasks(
            repartition_per_file(files),
            partial(_flat_map_files, _read_captures),
            _CAPTURE_SCHEMA,
        )
    )
    revisits = _find_revisits(
        captures.filter(F.col("payload_bytes") >= min_revisit_bytes), order_by
    )
    # Each collected list is bounded: at most one small entry per record in a single file.
    revisits_by_file = revisits.groupBy("path").agg(
        F.collect_list(F.struct("offset", "original")).alias("revisits")
    )
    conversion_inputs = repartition_per_file(
        materialize(files.join(revisits_by_file, "path", "left"))
    )
    schema = ", ".join(
        [
            "source string",
            "path string",
            *(f"n_{record_type} long" for record_type in _RECORD_TYPES),
        ]
    )
    return materialize(
        map_tasks(
            conversion_inputs,
            partial(
                _flat_map_files, partial(_convert_arc_file, folder, compression_level)
            ),
            schema,
        )
    )


def read_warc_files(archives: DataFrame) -> DataFrame:
    """Read WARC files into one row per record, with its main header fields, ``http_head`` and ``payload``.

    Lengths and SHA-1 block digests are validated. A revisit has an empty payload, and its ``refers_to`` is the
    ``record_id`` of the original. Null and duplicate paths are ignored.
    """
    files = repartition_per_file(
        materialize(archives.select("path").dropna().distinct())
    )
    return map_tasks(files, partial(_flat_map_files, _read_warc_rows), _WARC_SCHEMA)


def list_captures(warc_records: DataFrame, key: Column) -> DataFrame:
    """Return one row per response or revisit from ``read_warc_files``, identified by ``key``, without payloads.

    Each row has ``record_type`` and the ``payload_bytes`` and ``payload_digest`` of the full payload. For a revisit,
    these describe the original response; ``refers_to`` is that response's key, or null if it is not in the input.
    """
    captures = warc_records.filter(
        F.col("record_type").isin("response", "revisit")
    ).select(
        key.alias("key"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.coalesce("refers_to", "record_id").alias("holder"),
    )
    materialized = materialize(captures)
    responses, revisits = (
        materialized.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.select(
        "holder", "payload_bytes", F.col("key").alias("refers_to")
    )
    resolved_revisits = skew_join(
        revisits.drop("payload_bytes"), originals, "holder", "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "holder"
    )


def _find_revisits(captures: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the ``path`` and ``offset`` of each duplicate payload, with its earliest capture as ``original``."""
    record_ref = F.struct("record_id", "target_uri", "date")
    earliest = F.min_by(record_ref, F.struct(*order_by, "path", "offset")).alias(
        "original"
    )
    originals = (
        captures.groupBy("payload_digest")
        .agg(earliest, F.count("*").alias("n"))
        .filter("n > 1")
    )
    matched_captures = skew_join(
        captures.select("payload_digest", "path", "offset", "record_id"),
        originals,
        "payload_digest",
    )
    return matched_captures.filter(F.col("record_id") != F.col("original.record_id"))


def _flat_map_files(
    rows_of: Callable[..., Iterable[dict]], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Call ``rows_of`` with each input row as keyword arguments, and yield its output in size-bounded batches."""
    buffer, n_bytes = [], 0
    for row in (
        row
        for batch in batches
        for file in batch.to_pylist()
        for row in rows_of(**file)
    ):
        buffer.append(row)
        n_bytes += (
            _ROW_BYTES + len(row.get("payload", "")) + len(row.get("http_head", ""))
        )
        if n_bytes >= _BATCH_BYTES:
            yield {name: [row[name] for row in buffer] for name in buffer[0]}
            buffer, n_bytes = [], 0
    if buffer:
        yield {name: [row[name] for row in buffer] for name in buffer[0]}


def _read_captures(path: str) -> Iterator[dict]:
    with records.open_archive(path) as stream:
        for record in records.read_arc_records(stream):
            if _record_type(record) == "response" and not record.truncated:
                http_head, payload = records.split_http(record.content)
                yield {
                    "path": path,
                    "offset": record.offset,
                    "record_id": _record_id(path, record.offset),
                    "target_uri": record.url,
                    "date": record.date,
                    "http_head": http_head.decode("latin1"),
                    "payload_bytes": len(payload),
                    "payload_digest": records.digest(payload),
                }


def _convert_arc_file(
    folder: str, compression_level: int, path: str, revisits: list[dict] | None
) -> Iterator[dict]:
    originals_by_offset = {
        revisit["offset"]: revisit["original"] for revisit in revisits or ()
    }
    stem = posixpath.basename(path).removesuffix(".gz").removesuffix(".arc")
    # Append a hash of the path, since crawls in different folders often reuse file names.
    output_path = (
        f"{folder}/{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, path).hex[:16]}.warc.gz"
    )
    counts, warcinfo_id = Counter(), None
    with records.open_archive(path) as stream, creating(output_path) as output:
        for record in records.read_arc_records(stream):
            fields, block = _to_warc_record(
                path, record, originals_by_offset.get(record.offset)
            )
            if fields["WARC-Type"] == "warcinfo":
                warcinfo_id, fields["WARC-Filename"] = fields[
                    "WARC-Record-ID"
                ], posixpath.basename(output_path)
            else:
                fields["WARC-Warcinfo-ID"] = warcinfo_id
            output.write(records.build_warc_member(fields, block, compression_level))
            counts[fields["WARC-Type"]] += 1
    yield {
        "source": path,
        "path": output_path,
        **{f"n_{record_type}": counts[record_type] for record_type in _RECORD_TYPES},
    }


def _to_warc_record(
    path: str, record: records.ArcRecord, original: dict | None
) -> tuple[dict, bytes]:
    """Convert an ARC record to WARC header fields and a content block."""
    record_type = _record_type(record)
    http_head, payload = records.split_http(record.content)
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(path, record.offset),
        "WARC-Date": record.date,
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "Content-Type": _HTTP_RESPONSE if record_type == "response" else record.mime,
    }
    if record_type in ("response", "resource"):
        fields["WARC-Target-URI"] = record.url
        fields["WARC-IP-Address"] = None if record.ip in ("-", "0.0.0.0") else record.ip
        fields["WARC-Payload-Digest"] = records.digest(payload)
    if original is None:
        return fields, record.content
    fields["WARC-Type"] = "revisit"
    fields["WARC-Profile"] = REVISIT_PROFILE
    fields["WARC-Refers-To"] = original["record_id"]
    fields["WARC-Refers-To-Target-URI"] = original["target_uri"]
    fields["WARC-Refers-To-Date"] = original["date"]
    return fields, http_head


def _record_type(record: records.ArcRecord) -> str:
    if record.url is None:
        return "metadata"
    if record.opens_file:
        return "warcinfo"
    return "response" if record.content.startswith(b"HTTP/") else "resource"


def _record_id(path: str, offset: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}').urn}>"


def _read_warc_rows(path: str) -> Iterator[dict]:
    with records.open_archive(path) as stream:
        for fields, block in records.read_warc_records(stream):
            is_http = fields.get("content-type", "").startswith("application/http")
            http_head, payload = records.split_http(block) if is_http else (b"", block)
            yield {
                "path": path,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "target_uri": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "refers_to": fields.get("warc-refers-to"),
                "payload_digest": fields.get("warc-payload-digest"),
                "truncated": "warc-truncated" in fields,
                "http_head": http_head.decode("latin1"),
                "payload": payload,
            }
