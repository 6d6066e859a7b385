"""Column functions for parsing the simple HTML in feed and catalog fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an anchor at the start of a value. Its only attribute must be a double-quoted href.
ANCHOR = r'\A<a href="([^"]*)">([^<]*)</a>'


def anchor_text(value: Column | str) -> Column:
    """Return the text of a leading anchor, or the original value if there is none."""
    return F.coalesce(_extract_anchor_group(value, 2), value)


def anchor_url(value: Column | str) -> Column:
    """Return the URL of a leading anchor, or null if there is none."""
    return _extract_anchor_group(value, 1)


def visible_text(value: Column | str) -> Column:
    """Strip HTML tags from ``value``."""
    # Match and preserve an unclosed "<" with everything after it, so each later "<" does not rescan to the end.
    return F.regexp_replace(value, "<[^>]*+>|(<[^>]*+)", "$1")


def _extract_anchor_group(value: Column | str, group: int) -> Column:
    return F.get(F.regexp_extract_all(value, F.lit(ANCHOR), group), 0)
