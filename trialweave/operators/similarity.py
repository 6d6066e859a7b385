"""Similarity joins between two vocabularies, implemented as equi-joins on signatures.

Each name gets a few hashed signatures that act as blocking keys: similar names always share one, and others rarely do.
Candidate pairs are then verified exactly, so there are no false negatives or false positives.
Inputs have one column of distinct names; results have ``name`` from the first and ``match`` from the second.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialweave.functions.periods import floor_div
from trialweave.functions.text import literal_array
from trialweave.operators.edit_join import join_within_two_edits
from trialweave.operators.packed_join import find_pairs_by_hash
from trialweave.operators.partitioning import (
    repartition_for_fan_out,
    repartition_evenly,
)
from trialweave.operators.skew import fanned_out_join, skew_join
from trialweave.workspace import checkpoint_all, materialize, materialize_all

MAX_EDITS = 2

# The number of deletion or trigram-triple signatures grows steeply with length, so longer names use other schemes.
# All schemes find the same pairs.
MAX_SHORT_NAME_LENGTH = 40
_N_SEGMENTS = 20

# Each tier is (trigrams per signature, maximum trigram count of a name in that tier).
_GRAM_TIERS = ((3, MAX_SHORT_NAME_LENGTH), (2, 256), (1, 2**31 - 1))

_GRAM_SLOTS = 2**14


def find_edit_neighbours(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return all pairs whose Levenshtein ``distance``, measured in code points, is at most ``MAX_EDITS``.

    Extra columns on either side are passed through, and every row of a duplicate name is paired. Pairs can far
    outnumber names, so pass in the columns needed downstream and aggregate the result instead of joining or storing it.
    """
    distance = F.when(F.col("name") == F.col("match"), 0).otherwise(
        F.levenshtein("name", "match", MAX_EDITS)
    )
    return (
        edit_candidates(names, vocabulary)
        .filter(distance >= 0)
        .withColumn("distance", distance)
    )


def edit_candidates(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return candidate pairs for ``find_edit_neighbours``: each true match once, plus a few false positives.

    A signature covers nearly the whole name, so a common stem alone never produces a candidate pair.
    Short names are paired if deleting up to two characters from each gives the same string. Long names are split into
    twenty segments, of which two edits can change at most two.
    """
    names = names.toDF("name", *names.columns[1:])
    vocabulary = vocabulary.toDF("match", *vocabulary.columns[1:])
    combined = materialize(
        repartition_evenly(names.unionByName(vocabulary, allowMissingColumns=True))
    )
    name_len = F.length("name")
    match_len = F.length("match")
    short_names = combined.filter(
        (name_len <= MAX_SHORT_NAME_LENGTH + MAX_EDITS)
        | (match_len <= MAX_SHORT_NAME_LENGTH)
    )
    pairs = join_within_two_edits(short_names, len(names.columns))

    may_match_long = name_len > MAX_SHORT_NAME_LENGTH - MAX_EDITS
    is_long = match_len > MAX_SHORT_NAME_LENGTH
    n_names, n_matches = combined.agg(
        F.count_if(may_match_long), F.count_if(is_long)
    ).first()
    if not (n_names and n_matches):
        return pairs
    long_dfs = combined.filter(may_match_long).select(names.columns), combined.filter(
        is_long
    ).select(vocabulary.columns)
    return pairs.unionByName(
        _find_long_name_candidates(
            *long_dfs, (9 * n_names + n_matches) * _N_SEGMENTS**2 / 2
        )
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct code point trigrams of ``text``, without padding."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...))."), 1))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays, or null if both are empty."""
    return F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )


def find_trigram_neighbours(
    names: DataFrame, vocabulary: DataFrame, threshold: float
) -> DataFrame:
    """Return all pairs whose trigram sets have a Jaccard ``similarity`` of at least ``threshold``."""
    pairs = find_trigram_candidates(names, vocabulary, threshold).groupBy(
        "name", "match"
    )
    # Wrap the similarity in an aggregate so it is computed once per pair, not once per shared signature.
    similarity = F.when(
        F.count("*") > 0, jaccard(trigrams("name"), trigrams("match"))
    ).alias("similarity")
    return pairs.agg(similarity).filter(F.col("similarity") >= threshold)


def find_trigram_candidates(
    names: DataFrame, vocabulary: DataFrame, threshold: float
) -> DataFrame:
    """Return candidates for ``find_trigram_neighbours``: each true match at least once, plus a few false positives.

    With trigrams sorted by ascending frequency, similar names must share several in their prefixes (the extended
    prefix filter of Wang, Li and Feng, 2012). Triples of rare trigrams stay selective in a large vocabulary, where
    every individual trigram is common. The number of trigrams skipped to reach a triple also bounds the overlap (the
    positional filter of Xiao et al., 2008), which prunes the many pairs that only share a long suffix.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    names, vocabulary = checkpoint_all(
        _with_grams(_repartition_names(names)),
        _with_grams(_repartition_names(vocabulary)),
    )
    sorted_grams = _sort_grams_by_frequency(names.union(vocabulary))
    exact_threshold = Fraction(str(threshold))
    probes, index = (
        _build_gram_signatures(df.withColumn("grams", sorted_grams), exact_threshold)
        for df in (names, vocabulary)
    )

    # For the smaller name in a pair, the signature must leave enough trigrams to match a name of the same size.
    # Two signatures that both fail this check get different join keys, so they are never compared.
    in_short_prefix = _meets_threshold(
        F.col("left"), 2 * F.col("size"), exact_threshold
    )
    probes = probes.withColumn("signature", F.xxhash64("signature", in_short_prefix))
    index = index.withColumn(
        "meets_early",
        F.explode(F.array_distinct(F.array(F.lit(True), ~in_short_prefix))),
    )
    index = index.withColumn("signature", F.xxhash64("signature", "meets_early"))

    pairs = _join_on_signature(
        probes,
        index.withColumnsRenamed(
            {name: f"match_{name}" for name in ("size", "left", "bits")}
        ),
    )
    total_size = F.col("size") + F.col("match_size")
    # Each bit that differs between the bitmaps implies a trigram present in only one of the names.
    bitmap_bound = F.shiftright(
        total_size - F.bit_count(F.col("bits").bitwiseXOR(F.col("match_bits"))), 1
    )
    is_candidate = _meets_threshold(
        F.least("left", "match_left", bitmap_bound), total_size, exact_threshold
    )
    return pairs.filter(is_candidate).select("name", "match")


def _repartition_names(names: DataFrame) -> DataFrame:
    return repartition_for_fan_out(names.toDF("text"))


def _join_on_signature(probes: DataFrame, index: DataFrame) -> DataFrame:
    probes = probes.withColumnRenamed("text", "name")
    index = index.withColumnRenamed("text", "match")
    return fanned_out_join(probes, index, "signature")


def _find_long_name_candidates(
    names: DataFrame, vocabulary: DataFrame, n_signatures: float
) -> DataFrame:
    """Pair rows that share all but two segments. Signatures are shuffled with a row ID instead of the full text."""
    # IDs are disjoint between the two sides and materialized immediately, so a task retry cannot change them.
    row_id = F.monotonically_increasing_id() * 2
    names, vocabulary = materialize_all(
        names.withColumn("_left", row_id), vocabulary.withColumn("_right", row_id + 1)
    )

    def build_signatures(
        df: DataFrame, is_left: bool, length_deltas: Sequence[int]
    ) -> DataFrame:
        flags = {"is_left": F.lit(is_left), "is_right": F.lit(not is_left)}
        return _build_segment_signatures(
            repartition_for_fan_out(df.toDF("text", "id")).withColumns(flags),
            length_deltas,
        )

    probes = build_signatures(names.select("name", "_left"), True, (-1, 0, 1))
    index = build_signatures(vocabulary.select("match", "_right"), False, (0,))
    pairs = find_pairs_by_hash(probes.union(index), n_signatures).toDF(
        "_left", "_right"
    )
    return skew_join(skew_join(pairs, names, "_left"), vocabulary, "_right").drop(
        "_left", "_right"
    )


def _build_segment_signatures(
    names: DataFrame, length_deltas: Sequence[int]
) -> DataFrame:
    """Hash each name with every pair of segments removed, trying all ``length_deltas`` for both removed segments."""
    first, second, first_delta, second_delta = map(
        F.col, ("first", "second", "first_growth", "second_growth")
    )
    segment_pairs = (
        names.withColumn(
            "first", F.explode(F.sequence(F.lit(0), F.lit(_N_SEGMENTS - 2)))
        )
        .withColumn("second", F.explode(F.sequence(first + 1, F.lit(_N_SEGMENTS - 1))))
        .withColumn("first_growth", F.explode(F.lit(list(length_deltas))))
        .withColumn("second_growth", F.explode(F.lit(list(length_deltas))))
    )
    original_len = F.length("text") - first_delta - second_delta

    def slice_segments(start: Column, stop: Column, offset: Column) -> Column:
        begin, end = (
            floor_div(idx * original_len.cast("long"), _N_SEGMENTS).cast("int")
            for idx in (start, stop)
        )
        return F.substring("text", begin + offset + 1, end - begin)

    prefix = slice_segments(F.lit(0), first, F.lit(0))
    middle = slice_segments(first + 1, second, first_delta)
    suffix = slice_segments(second + 1, F.lit(_N_SEGMENTS), first_delta + second_delta)
    return segment_pairs.select(
        *names.columns,
        F.xxhash64(original_len, first, second, prefix, middle, suffix).alias("hash"),
    )


def _with_grams(names: DataFrame) -> DataFrame:
    """Add ``grams`` (the hashed trigrams) and ``bits`` (a 64-bit bitmap in which each trigram toggles one bit)."""
    hashed = names.withColumn(
        "grams", F.transform(trigrams("text"), lambda gram: F.xxhash64(gram))
    )
    bitmap = F.expr(
        "aggregate(grams, 0L, (bits, gram) -> bits ^ shiftleft(1L, int(gram & 63)))"
    )
    return hashed.withColumn("bits", bitmap)


def _sort_grams_by_frequency(df: DataFrame) -> Column:
    """Sort ``grams`` by ascending frequency. Any consistent order is correct, so a fixed-size count table suffices."""

    def get_bucket(gram: Column | str) -> Column:
        return F.pmod(gram, F.lit(_GRAM_SLOTS)).cast("int")

    counts = dict(
        df.select(F.explode("grams").alias("gram"))
        .groupBy(get_bucket("gram"))
        .count()
        .collect()
    )
    lookup = literal_array(
        (counts.get(bucket, 0) for bucket in range(_GRAM_SLOTS)), "long"
    )
    ranked = F.transform(
        "grams",
        lambda gram: F.struct(
            F.get(lookup, get_bucket(gram)).alias("n"), gram.alias("gram")
        ),
    )
    return F.sort_array(ranked)["gram"]


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of trigrams that a set of this size must share with any match."""
    return -floor_div(
        -size.cast("long") * threshold.numerator, threshold.denominator
    ).cast("int")


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with this ``overlap`` and sizes summing to ``total_size`` meet the Jaccard threshold."""
    return (
        overlap.cast("long") * threshold.denominator
        >= (total_size - overlap).cast("long") * threshold.numerator
    )


def _build_gram_signatures(df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each name's ``size`` and signatures; ``left`` bounds the overlap if that signature is the first shared."""
    size = F.col("size")
    with_sizes = df.withColumn("size", F.size("grams")).withColumn(
        "shared", _min_overlap(size, threshold)
    )
    # A pair uses the widest signature that both names support. A name also needs a narrower tier if it could
    # match a name too long for the wider one, or could share too few trigrams for it.
    tiers, needs_tier = [], F.lit(True)
    for width, max_grams in _GRAM_TIERS:
        tiers.append(F.when(needs_tier & size.between(width, max_grams), width))
        needs_tier = (F.col("shared") < width) | (size > float(threshold * max_grams))
    widths = F.array(*tiers)
    signatures = with_sizes.withColumn("width", F.explode(widths)).dropna(
        subset="width"
    )
    signatures = signatures.withColumns(
        {"place": F.lit(-1), "signature": F.col("width")}
    )
    for i in range(3):
        # The i-th shared trigram is at most (size - minimum overlap) positions past position i.
        positions = F.sequence(F.col("place") + 1, size - F.col("shared") + i)
        signatures = signatures.withColumn(
            "place",
            F.explode(
                F.when(F.col("width") > i, positions).otherwise(F.array("place"))
            ),
        )
        signatures = signatures.withColumn(
            "signature", F.xxhash64("signature", F.get("grams", "place"))
        )
    n_skipped = F.col("place") + 1 - F.col("width")
    return signatures.select(
        "text", "size", "bits", (size - n_skipped).alias("left"), "signature"
    )
