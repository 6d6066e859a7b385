"""Column functions for whitespace, comma-separated lists, flags and identifiers."""

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four information separators, as a regex character class and as a string of characters.
# Java's \s and SQL's trim cover far fewer characters.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_SPACES = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)


def quoted(name: str) -> str:
    """Quote ``name`` as a column identifier, since file headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with the literal ``name``, escaping any special characters."""
    return F.col(quoted(name))


def literal_array(values: Iterable, element_type: str = "string") -> Column:
    """Build a constant array, sent to the JVM as a single JSON literal rather than element by element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace from ``text``."""
    return F.trim(text, F.lit(_SPACES))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with the empty string."""
    return F.coalesce(text, F.lit(""))


def split_commas(text: Column | str) -> Column:
    """Split on each comma and any whitespace after it. Empty tokens are kept, and null input returns null."""
    # ``split`` compiles a regex for every row unless the separator is a single literal character.
    return F.split(F.regexp_replace(text, f",{SPACE}++", ","), ",")


def parse_list(text: Column | str) -> Column:
    """Trim a comma-separated list and return its non-empty tokens. Null input returns an empty array."""
    return F.array_remove(split_commas(strip(null_to_empty(text))), "")


def split_positional(text: Column | str, separator: str) -> Column:
    """Split on a literal separator, dropping only trailing empty tokens so that positions are preserved.

    Null input returns an empty array.
    """
    pattern = re.escape(separator)
    trimmed = empty_to_null(F.regexp_replace(text, rf"(?:{pattern})++\z", ""))
    return F.coalesce(F.split(trimmed, pattern), F.array())


def parse_flag(text: Column | str) -> Column:
    """Return true for exactly ``Y``, false for exactly ``N`` and null for anything else."""
    return F.when(F.equal_null(text, F.lit("Y")), True).when(
        F.equal_null(text, F.lit("N")), False
    )


def numeric_id(text: Column | str) -> Column:
    """Normalize a numeric ID for comparison by stripping leading zeros. Returns null unless it is all ASCII digits."""
    return F.when(F.rlike(text, F.lit(r"\A[0-9]+\z")), F.ltrim(text, F.lit("0")))


def digits_of(text: Column | str) -> Column:
    """Remove everything except ASCII digits from ``text``."""
    return F.regexp_replace(text, "[^0-9]+", "")


def split_combination(name: Column | str) -> Column:
    """Split a combination such as ``A / b`` into trimmed ingredient names."""
    return F.transform(F.split(name, "/"), strip)


def combination_key(name: Column | str) -> Column:
    """Build a canonical key for a combination, ignoring ingredient order, case and surrounding whitespace."""
    return F.array_join(
        F.sort_array(F.transform(split_combination(name), F.lower)), "/"
    )
