"""Column functions for detecting and decoding unknown character encodings.

Spark's string functions need valid text, so raw bytes are handled as *byte text*: a latin1 string with
exactly one character per byte. It can be split and matched like any string and converted back losslessly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LATIN1 = "latin1"
WINDOWS_1252 = "windows-1252"

# Bytes that are undefined in windows-1252.
UNASSIGNED_BYTES = b"\x81\x8d\x8f\x90\x9d"

# Bytes that decode differently in windows-1252 and latin1.
_REASSIGNED_BYTES = bytes(
    byte for byte in range(0x80, 0xA0) if byte not in UNASSIGNED_BYTES
)

# The well-formed UTF-8 byte sequences of RFC 3629.
_UTF8_SEQUENCES = (
    r"[\x00-\x7F]++",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)


def to_byte_text(content: Column | str) -> Column:
    """Convert binary ``content`` to byte text."""
    return F.decode(content, "ISO-8859-1")


def to_bytes(byte_text: Column | str) -> Column:
    """Convert ``byte_text`` back to binary."""
    return F.encode(byte_text, "ISO-8859-1")


def is_ascii(byte_text: Column | str) -> Column:
    """Check whether every byte is at most 0x7F."""
    return F.octet_length(byte_text) == F.length(byte_text)


def is_utf8(byte_text: Column | str) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return F.is_valid_utf8(to_bytes(byte_text).cast("string"))


def decode_utf8(byte_text: Column | str) -> Column:
    """Decode the bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(to_bytes(byte_text).cast("string"))


def utf8_prefix_length(byte_text: Column | str) -> Column:
    """Return the length in bytes of the longest valid UTF-8 prefix."""
    return F.length(
        F.regexp_extract(byte_text, rf"\A(?:{'|'.join(_UTF8_SEQUENCES)})*+", 0)
    )


def needs_latin1(byte_text: Column | str) -> Column:
    """Whether some byte has no meaning in windows-1252."""
    return F.rlike(byte_text, F.lit(f"[{UNASSIGNED_BYTES.decode(LATIN1)}]"))


def legacy_encoding(use_latin1: Column) -> Column:
    """Return a file's legacy encoding name, given its ``needs_latin1`` result."""
    return F.when(use_latin1, LATIN1).otherwise(WINDOWS_1252)


def decode_legacy(byte_text: Column, encoding: Column) -> Column:
    """The bytes read in ``encoding``. Spark has no windows-1252 codec, so its few own characters are mapped."""
    remapped = F.translate(
        byte_text,
        _REASSIGNED_BYTES.decode(LATIN1),
        _REASSIGNED_BYTES.decode(WINDOWS_1252),
    )
    needs_remap = (encoding == WINDOWS_1252) & byte_text.rlike(r"[\x80-\x9F]")
    return F.when(needs_remap, remapped).otherwise(byte_text)
