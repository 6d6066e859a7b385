"""Case-insensitive word and phrase search over HTML text."""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import count
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialweave.functions.markup import visible_text
from trialweave.functions.text import literal_array

# Chunks up to this many bytes are not worth condensing.
ABRIDGE_ABOVE = 256

# Matches through a chunk's first ">". Captures the leading text and, if the tag opens within the chunk, its "<".
_LEADING_TAG_PATTERN = r"\A([^<>]*+)(?:(<)[^>]*+)?>"


def search_terms(query: str) -> list[str]:
    """Tokenize a query into lowercase terms, treating each double-quoted phrase as one term."""
    return [
        (phrase or word).lower()
        for phrase, word in re.findall(r'"([^"]*)"|([^ ]+)', query)
    ]


def contains_all_terms(lower_text: Column, terms: Sequence[str]) -> Column:
    """Check whether the text contains every term as a substring."""
    return reduce(and_, map(lower_text.contains, terms), F.lit(True))


def abridge(html: Column, terms: Sequence[str]) -> Column:
    """Condense an HTML chunk so the same ``terms`` match the visible text, regardless of the surrounding chunks.

    This allows the chunks of a very large field to be searched in parallel. A chunk may start or end inside a tag
    that spans a chunk boundary, so its leading and trailing segments are condensed separately from the middle.
    """
    prefix = F.regexp_extract(html, _LEADING_TAG_PATTERN, 0)
    rest = visible_text(F.regexp_replace(html, _LEADING_TAG_PATTERN, ""))
    segments = F.array(
        F.regexp_extract(prefix, _LEADING_TAG_PATTERN, 1),
        F.concat(
            F.regexp_extract(prefix, _LEADING_TAG_PATTERN, 2), F.right(prefix, F.lit(1))
        ),
    )
    segments = F.concat(
        segments, F.regexp_extract_all(rest, F.lit(r"(?s)[^<]++|<.*+"), 0)
    )
    condensed = F.transform(
        F.transform(segments, F.lower), lambda text: condense_for_search(text, terms)
    )
    return F.when(
        F.octet_length(html) > ABRIDGE_ABOVE, F.array_join(condensed, "")
    ).otherwise(html)


def condense_for_search(text: Column, terms: Sequence[str]) -> Column:
    """Reduce ``text`` to the terms it contains, plus a prefix and suffix long enough for cross-boundary matches."""
    max_term_len = max([1, *map(len, terms)])
    separator = next(
        char for char in map(chr, count()) if not any(char in term for term in terms)
    )
    matches = F.filter(literal_array(terms), lambda term: text.contains(term))
    condensed = F.concat_ws(
        separator,
        F.left(text, F.lit(max_term_len)),
        matches,
        F.right(text, F.lit(max_term_len)),
    )
    return F.when(F.length(text) > 2 * max_term_len, condensed).otherwise(text)
