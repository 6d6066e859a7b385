"""Column expressions for citation lookup keys and display labels."""

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialweave.functions.text import split_positional

# Keys containing this marker are lowercased for lookup; DOIs and URLs keep their original case.
PUBMED_MARKER = "PMID:"

LABEL_STYLES = ("ref", "alpha", "number")


def citation_tokens(refs: Column | str) -> Column:
    """Split ``refs`` into citations on commas, dropping at most one space after each comma."""
    return split_positional(F.regexp_replace(refs, ", ", ","), ",")


def citation_key(token: Column) -> Column:
    """Return the lookup key for a citation: lowercased for PubMed references, otherwise unchanged."""
    return F.when(token.contains(PUBMED_MARKER), F.lower(token)).otherwise(token)


def citation_label(token: Column, position: Column, style: str) -> Column:
    """Return the label for the citation at zero-based ``position``: its text, ``[a]`` or ``[1]``, per ``style``.

    The ``alpha`` style falls back to numbers after ``z``.
    """
    if style not in LABEL_STYLES:
        raise ValueError(f"style must be one of {LABEL_STYLES}, not {style!r}")
    if style == "ref":
        return token
    label = (position + 1).cast("string")
    if style == "alpha":
        letter = F.substring(F.lit(ascii_lowercase), position + 1, 1)
        label = F.when(position < len(ascii_lowercase), letter).otherwise(label)
    return F.concat(F.lit("["), label, F.lit("]"))
