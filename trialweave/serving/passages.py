"""Operations on texts too long for one value, passed as ``pieces``: rows of non-null ``doc``, ``piece`` number and ``text``.

A document's text is its pieces concatenated in order with no separator. The full text is never assembled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialweave.functions.periods import floor_div
from trialweave.operators.ordering import (
    number_rows,
    ordered_join,
    ordered_list,
    add_exclusive_prefix_sum,
)
from trialweave.operators.skew import skew_join
from trialweave.workspace import materialize


def split_into_passages(pieces: DataFrame, size: int, overlap: int = 0) -> DataFrame:
    """Split texts into fixed-size passages: ``passage`` k has ``size + overlap`` characters of ``text`` from k * size.

    The result is independent of the piece boundaries, and an empty text yields no passages. ``pieces`` is read twice.
    """
    if not 0 <= overlap <= size:
        raise ValueError("a passage cannot overlap more than the next one")
    non_empty = pieces.filter(F.col("text") != "")
    lengths = non_empty.select("doc", "piece", F.length("text").alias("length"))
    with_offsets = non_empty.join(
        add_exclusive_prefix_sum(lengths, ["doc"], ["piece"], "length", "offset"),
        ["doc", "piece"],
    )

    # Left-pad each piece to its offset within its first passage, so that a single regex pass can split it.
    padding = (F.col("offset") % size).cast("int")
    chunks = F.regexp_extract_all(
        F.concat(F.repeat(F.lit(" "), padding), "text"), F.lit(f"(?s).{{1,{size}}}"), 0
    )
    exploded = with_offsets.select(
        "doc", "offset", F.posexplode_outer(chunks).alias("step", "cell")
    )
    passage_no = floor_div(F.col("offset"), size) + F.col("step")
    start = F.when(F.col("step") == 0, padding).otherwise(0)
    part = F.substr("cell", start + 1)
    main_part = (passage_no, start, part)
    overlap_part = (passage_no - 1, start + size, F.left(part, overlap - start))
    part_structs = F.array(
        *(
            F.struct(a.alias("passage"), b.alias("start"), c.alias("part"))
            for a, b, c in (main_part, overlap_part)
        )
    )
    parts = exploded.select("doc", F.inline(part_structs)).filter(
        "passage >= 0 AND part != ''"
    )
    return parts.groupBy("doc", "passage").agg(
        ordered_join(F.col("part"), ["start"], "").alias("text")
    )


def rank_texts(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Assign each non-empty ``doc`` a one-based ``rank`` with exactly the same order and ties as the full texts.

    Passages of ``size`` characters are replaced by their ranks, then lists of ``size`` ranks by theirs, and so on until
    each text is a single rank. No sort key is longer than ``size``, and a terabyte of text takes four iterations.
    """
    segments = materialize(
        split_into_passages(pieces, size).toDF("doc", "place", "unit")
    )
    while True:
        ranked = skew_join(
            segments,
            number_rows(segments.select("unit").distinct(), ["unit"], "rank"),
            "unit",
        )
        if segments.filter(F.col("place") > 0).isEmpty():
            return ranked.select("doc", "rank")
        rank_lists = ranked.groupBy("doc", floor_div(F.col("place"), size)).agg(
            ordered_list(F.col("rank"), ["place"])
        )
        segments = materialize(rank_lists.toDF("doc", "place", "unit"))
