"""Mine collocations: phrases whose parts occur together far more often than expected by chance.

Collocations are candidates for a tokenizer's vocabulary, and reveal boilerplate that is too short for deduplication.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialweave.llm.phrase_counts import MEMORY_BUDGET_BYTES, count_phrases
from trialweave.operators.ordering import add_group_row_number
from trialweave.operators.skew import skew_join
from trialweave.workspace import materialize

MIN_COUNT = 100
MAX_WORDS = 5

# A phrase is treated as a fragment if a longer phrase accounts for at least this percentage of its occurrences.
FRAGMENT_PERCENT = 100

# Scores are fixed-point integers, in thousandths.
_SCORE_SCALE = 1000


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    fragment_percent: int = FRAGMENT_PERCENT,
    memory_budget_bytes: int = MEMORY_BUDGET_BYTES,
) -> DataFrame:
    """Count the phrases in ``text`` for each ``lang`` and rank them as collocations.

    See ``phrase_counts.count_phrases`` and ``rank_collocations`` for the output columns and the handling of nulls,
    ties, duplicate rows and empty input.
    """
    counts = materialize(count_phrases(docs, min_count, max_words, memory_budget_bytes))
    return rank_collocations(counts, fragment_percent)


def rank_collocations(
    counts: DataFrame, fragment_percent: int = FRAGMENT_PERCENT
) -> DataFrame:
    """Score and rank each multi-word ``phrase`` within its ``lang``, given a materialized table of phrase counts.

    A phrase with frequency ``count`` is split into two parts with frequencies ``left_count`` and ``right_count``, out
    of the language's ``total_words``. A split's ``score`` is the ratio of observed to expected frequency, computed
    exactly and rounded down to integer thousandths. The lowest-scoring split is used, with ties going to the earliest.

    A phrase is dropped if a longer phrase contains it and has at least ``fragment_percent`` of its count. The rest get
    a 1-based ``rank``, ordered by score descending, then count descending, then phrase in byte order.
    """
    words = F.split("phrase", " ")
    candidates = counts.filter(F.col("n_words") >= 2)
    non_fragments = candidates.join(
        _max_extension_counts(counts), ["lang", "phrase"], "left"
    ).filter(
        F.col("extension").isNull()
        | (100 * F.col("extension") < fragment_percent * F.col("count"))
    )
    splits = non_fragments.select(
        "lang",
        "phrase",
        "count",
        F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"),
    )
    parts = {
        "left_count": F.array_join(F.slice(words, 1, F.col("cut")), " "),
        "right_count": F.array_join(
            F.slice(words, F.col("cut") + 1, F.size(words)), " "
        ),
        "total_words": F.lit(""),
    }
    lookup_keys = F.explode(
        F.create_map(
            *(entry for name, part in parts.items() for entry in (F.lit(name), part))
        )
    )
    part_counts = counts.select(
        "lang", F.col("phrase").alias("part"), F.col("count").alias("part_count")
    )
    joined = skew_join(
        splits.select("*", lookup_keys.alias("role", "part")),
        part_counts,
        ["lang", "part"],
    )
    split_counts = joined.groupBy(*splits.columns).agg(
        *(
            F.max(F.when(F.col("role") == name, F.col("part_count"))).alias(name)
            for name in parts
        )
    )
    min_score_split = F.min(
        F.struct(_collocation_score().alias("score"), "cut", *parts)
    ).alias("weakest")
    scored = materialize(
        split_counts.groupBy("lang", "phrase", "count")
        .agg(min_score_split)
        .select("*", "weakest.*")
    )
    ranked = add_group_row_number(
        scored, ["lang"], [F.desc("score"), F.desc("count"), "phrase"], "rank"
    )
    return ranked.select("lang", "rank", "phrase", "count", *parts, "score")


def _max_extension_counts(counts: DataFrame) -> DataFrame:
    """Return, for each ``phrase``, the maximum count of any longer phrase that contains it.

    Only one-word extensions are checked, because longer ones cannot be more frequent.
    """
    words = F.split("phrase", " ")
    subphrase_length = F.col("n_words") - 1
    subphrases = F.array(
        *(
            F.array_join(F.slice(words, start, subphrase_length), " ")
            for start in (1, 2)
        )
    )
    extensions = counts.filter(F.col("n_words") >= 3).select(
        "lang", F.explode(subphrases).alias("phrase"), "count"
    )
    return extensions.groupBy("lang", "phrase").agg(F.max("count").alias("extension"))


def _collocation_score() -> Column:
    """Compute a split's score. Products can overflow 64 bits, so use decimals, exact for counts of up to 17 digits."""
    count, total, left, right = (
        F.col(name).cast("decimal(17, 0)")
        for name in ("count", "total_words", "left_count", "right_count")
    )
    return F.call_function("div", count * total * _SCORE_SCALE, left * right)
