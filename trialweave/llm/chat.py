"""Formatting conversations as training text with a loss mask, and reading them back; all in built-in functions.

A turn is written ``<|im_start|>ROLE``, a line feed, the text, ``<|im_end|>`` and a line feed. Inside roles and
texts, the first character of a control string is written as a numeric reference such as ``&#60;``, so a message
can neither end its turn nor pass for another speaker.
"""

import codecs
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialweave.functions.text import null_to_empty
from trialweave.llm.reply_trees import select_best_branches, build_transcript_branches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"

# This template's markers, and those that common tokenizers and other templates reserve.
CONTROL_STRINGS = (
    TURN_START,
    TURN_END,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)


def format_reply_trees(messages: DataFrame, per_conversation: int = 1) -> DataFrame:
    """One row per path that ``reply_trees.best_branches`` chooses, which also says how odd rows are treated.

    It has ``conv_id``, ``branch``, ``branch_score``, the formatted ``text``, and as ``loss_spans`` where each
    assistant text lies in it: in code points, end exclusive. A null role or text is written as empty.
    """
    return _format_branches(select_best_branches(messages, per_conversation))


def format_transcripts(turns: DataFrame) -> DataFrame:
    """``format_reply_trees`` for the flat transcripts that ``reply_trees.transcript_branches`` describes."""
    return _format_branches(build_transcript_branches(turns))


def _format_branches(branches: DataFrame) -> DataFrame:
    opening = F.concat(
        F.lit(TURN_START),
        _replace(escape(null_to_empty("role")), "\n", _to_char_reference("\n")),
        F.lit("\n"),
    )
    parts = branches.withColumn("body", escape(null_to_empty("text")))
    turns = parts.withColumn("turn", F.concat(opening, "body", F.lit(TURN_END + "\n")))
    written = F.sum(F.length("turn")).over(
        Window.partitionBy("conv_id", "branch").orderBy("position")
    )
    placed = turns.select(
        "conv_id",
        "branch",
        "branch_score",
        "position",
        "turn",
        F.when(F.col("role") == TRAINED_ROLE, F.length("body")).alias("n_trained"),
    ).withColumn("end", written - len(TURN_END + "\n"))
    span = F.when(
        F.col("n_trained").isNotNull(),
        F.struct((F.col("end") - F.col("n_trained")).alias("start"), "end"),
    )
    return placed.groupBy("conv_id", "branch", "branch_score").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "turn")))["turn"], ""
        ).alias("text"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    """``text`` without control strings, in a form that ``unescape`` restores exactly."""
    literal_references = _replace(text, "&#", _to_char_reference("&") + "#")
    return reduce(
        lambda done, control: _replace(
            done, control, _to_char_reference(control[0]) + control[1:]
        ),
        CONTROL_STRINGS,
        literal_references,
    )


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    characters = [*sorted({control[0] for control in CONTROL_STRINGS}), "\n", "&"]
    return reduce(
        lambda done, character: _replace(
            done, _to_char_reference(character), character
        ),
        characters,
        text,
    )


def parse_turns(formatted: Column | str) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation."""

    def parse(marked: Column) -> Column:
        role_and_text = F.split(F.substring_index(marked, TURN_END, 1), "\n", 2)
        return F.struct(
            unescape(role_and_text[0]).alias("role"),
            unescape(role_and_text[1]).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_START)), ""), parse
    )


def masked_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """The unescaped text under each span of the loss mask.

    Finding a code point in UTF-8 means walking the text from its start, so spans are cut from one copy in UTF-32.
    """

    def cut(wide: Column, span: Column) -> Column:
        piece = F.substring(wide, 4 * span.start + 1, 4 * (span.end - span.start))
        return unescape(F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), piece), "UTF-32"))

    once = F.array(F.encode(formatted, "UTF-32"))
    return F.flatten(
        F.transform(
            once, lambda wide: F.transform(loss_spans, lambda span: cut(wide, span))
        )
    )


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
