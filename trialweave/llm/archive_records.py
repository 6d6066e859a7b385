"""Record formats for ARC (versions 1 and 2) and WARC 1.1 files. Records are streamed one at a time."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO, NamedTuple

import pyarrow as pa

from trialweave.llm.files import open_input_file

# Record header fields, keyed by the ARC version declared in the file's first record.
ARC_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: (
        "url",
        "ip",
        "date",
        "mime",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
FILE_HEADER_SCHEME = "filedesc:"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_UNPRINTABLE = re.compile(rb"[^\x21-\x7E]")
_VERSION = re.compile(rb"([0-9]{1,3}) ")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_READ_BYTES = 2**24
_BUFFER_BYTES = 2**20


class ArcRecord(NamedTuple):
    """An ARC record at byte ``offset`` in the uncompressed file. ``url`` is None for bytes outside any valid record."""

    offset: int
    content: bytes
    url: str | None = None
    ip: str | None = None
    date: str = "1970-01-01T00:00:00Z"
    mime: str = "application/octet-stream"
    truncated: bool = False
    opens_file: bool = False


@contextmanager
def open_archive(address: str) -> Iterator[BinaryIO]:
    """Open an uncompressed or multi-member gzip archive as a binary stream."""
    with open_input_file(address) as file:
        is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        source = pa.CompressedInputStream(file, "gzip") if is_compressed else file
        with io.BufferedReader(source, _BUFFER_BYTES) as stream:
            yield stream


def read_arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of an ARC file, using only the length in each header to find record boundaries.

    A malformed header line is yielded as a record with no ``url``, and parsing resumes at the next line.
    A record cut off by EOF is marked ``truncated``. Concatenated files are supported.
    """
    versions, position = tuple(ARC_FIELDS), 0
    while line := stream.readline():
        offset, position = position, position + len(line)
        if line.isspace():
            continue
        has_filedesc_scheme = line.startswith(FILE_HEADER_SCHEME.encode())
        candidate_versions = (
            (*versions, *ARC_FIELDS) if has_filedesc_scheme else versions
        )
        if header := next(
            filter(
                None,
                (_parse_arc_header(line, version) for version in candidate_versions),
            ),
            None,
        ):
            length = header.pop("length")
            content = _read_up_to(stream, length)
            position += len(content)
            # A crawled URL may also use this scheme; only a real file header declares a version.
            if version_match := has_filedesc_scheme and _VERSION.match(content):
                versions = (
                    [int(version_match[1])]
                    if int(version_match[1]) in ARC_FIELDS
                    else ARC_FIELDS
                )
            yield ArcRecord(
                offset,
                content,
                truncated=len(content) < length,
                opens_file=bool(version_match),
                **header,
            )
        else:
            yield ArcRecord(offset, line)


def read_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and content block. Raises on a corrupt record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record but found {line[:40]!r}")
        fields = {}
        while header_line := stream.readline().strip():
            name, _, value = header_line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = _read_up_to(stream, int(fields["content-length"]))
        expected = fields.get("warc-block-digest", "")
        if (
            len(block) < int(fields["content-length"])
            or expected.startswith("sha1:")
            and expected != digest(block)
        ):
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not match its length or digest"
            )
        yield fields, block


def build_warc_member(
    fields: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Serialize a WARC record as a gzip member, omitting None fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block),
        compression_level,
        _GZIP_WINDOW,
    )


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the status line) and payload. Non-HTTP content is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    header_end = (
        match.end() if (match := _HTTP_HEADER_END.search(content)) else len(content)
    )
    return content[:header_end], content[header_end:]


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _parse_arc_header(line: bytes, version: int) -> dict | None:
    names = ARC_FIELDS[version]
    # Split from the right because older crawlers left unescaped spaces in URLs.
    fields = dict(zip(names, line.rstrip().rsplit(b" ", len(names) - 1)))
    if (
        len(fields) < len(names)
        or not fields["length"].isdigit()
        or not (date := _to_iso_date(fields["date"]))
    ):
        return None
    text_fields = {
        name: _UNPRINTABLE.sub(_percent_encode, fields[name]).decode()
        for name in ("url", "ip", "mime")
    }
    return {**text_fields, "date": date, "length": int(fields["length"])}


def _percent_encode(byte: re.Match) -> bytes:
    return b"%%%02X" % ord(byte[0])


def _to_iso_date(timestamp: bytes) -> str | None:
    """Convert ``YYYYMMDDhhmmss`` to ISO 8601. Some crawlers omit the time or seconds, or add fractional seconds."""
    if not timestamp.isdigit() or len(timestamp) < 8:
        return None
    digits = timestamp.decode().ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}").isoformat() + "Z"
    except ValueError:
        return None


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length does not preallocate a huge buffer."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
