"""Dictionary-based phrase matching in free text, for dictionaries of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialweave.operators.skew import SkewedTable, skew_join

_WORD_CHARACTER = r"[\p{L}\p{Nd}]"

# Matches words, and symbols that do not directly follow a word. A text containing a name has all of its tokens.
_TOKEN = rf"{_WORD_CHARACTER}++|[^ ](?<!{_WORD_CHARACTER}[^ ])"


def occurs_in(name: Column, text: Column) -> Column:
    """Return whether ``text`` contains ``name`` literally, with no letter or digit directly before or after it."""
    escaped_name = F.concat(
        F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")
    )
    pattern = F.concat(
        F.lit(rf"(?:\A|[^{_WORD_CHARACTER}])"),
        escaped_name,
        F.lit(f"(?!{_WORD_CHARACTER})"),
    )
    # The regex is compiled per row, so check the common case of a space-delimited name first.
    return text.contains(name) & (
        _pad_with_spaces(text).contains(_pad_with_spaces(name)) | F.rlike(text, pattern)
    )


def find_phrases(
    texts: DataFrame, key: str, text_col: str, names: DataFrame
) -> DataFrame:
    """Join each row of ``texts``, unique by ``key``, to every ``name`` in ``names`` that ``occurs_in`` its text.

    The dictionary is joined rather than loaded into every task. Each name's blocking key is its least frequent
    token across the dictionary, and only texts containing that token are checked for the name.
    """
    name_tokens = names.select(
        "name", F.explode(_extract_distinct_tokens("name")).alias("token")
    )
    tokens_with_counts = skew_join(
        name_tokens, name_tokens.groupBy("token").count(), "token"
    )
    blocking_keys = tokens_with_counts.groupBy("name").agg(
        F.min(F.struct("count", "token"))["token"].alias("token")
    )
    text_tokens = texts.select(
        key, F.explode(_extract_distinct_tokens(text_col)).alias("token")
    )
    candidates = (
        SkewedTable(text_tokens, "token", spread_by=[key])
        .join(blocking_keys)
        .select(key, "name")
    )
    return texts.join(candidates, key).filter(occurs_in(F.col("name"), F.col(text_col)))


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def _extract_distinct_tokens(text_col: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text_col, F.lit(_TOKEN), 0))
