"""Tests for reply-tree branch selection and chat template round trips. All conversations are synthetic."""

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.support import to_multiset, rows
from trialweave.llm import chat, queries
from trialweave.llm.reply_trees import select_best_branches, build_transcript_branches

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def paths(branches_df):
    texts = F.sort_array(F.collect_list(F.struct("position", "text")))["text"]
    return rows(branches_df.groupBy("conv_id", "branch").agg(texts))


def test_best_branches_match_leaf_to_root_traversal(spark):
    rng = random.Random(3)
    messages = []
    expected = Counter()
    for conv_id, (size, lookback) in enumerate(
        [(1, 1), (9, 1), (40, 2), (40, 40), (17, 3)]
    ):
        parents = [
            None,
            *(rng.randrange(max(node - lookback, 0), node) for node in range(1, size)),
        ]
        scores = [float(rng.randint(-1, 2)) for _ in parents]
        messages += [
            (conv_id, node, parents[node], scores[node], "user", str(node))
            for node in range(size)
        ]
        branches = [[leaf] for leaf in range(size) if leaf not in parents]
        for branch in branches:
            while parents[branch[0]] is not None:
                branch.insert(0, parents[branch[0]])
        branches.sort(
            key=lambda branch: (
                -sum(scores[node] for node in branch) / len(branch),
                -len(branch),
                branch[-1],
            )
        )
        expected.update(
            (conv_id, rank, tuple(map(str, branch)))
            for rank, branch in enumerate(branches[:3], 1)
        )
    assert (
        paths(select_best_branches(spark.createDataFrame(messages, MESSAGES_SCHEMA), 3))
        == expected
    )


def test_best_branches_handle_orphans_cycles_duplicate_ids_and_nulls(spark):
    messages = [
        (1, 1, 99, None, "user", "orphan"),
        (1, 2, 1, 1.0, "assistant", "draft"),
        (1, 2, 1, 2.0, "assistant", "final"),
        (1, 2, 1, 2.0, "assistant", "final"),
        (1, None, 1, float("nan"), "assistant", "no id"),
        (2, 1, 2, 9.0, "user", "circle"),
        (2, 2, 1, 9.0, "user", "circle"),
        (2, 3, 2, 9.0, "user", "below the circle"),
        (2, 4, 4, 9.0, "user", "own parent"),
        (None, 1, None, 0.0, "user", "no conversation"),
        (None, 2, 1, 0.0, "user", "reply"),
    ]
    df = spark.createDataFrame(messages, MESSAGES_SCHEMA).withColumns(
        {"node": F.lit("extra"), "position": F.lit("extra")}
    )
    expected = to_multiset(
        (1, 1, ("orphan", "final")),
        (1, 2, ("orphan", "no id")),
        (None, 1, ("no conversation", "reply")),
    )
    assert paths(select_best_branches(df, 5)) == expected


def test_renders_template_and_loss_mask_without_python_udfs(spark):
    messages = [
        (1, 1, None, 0.0, "user", "😀?"),
        (1, 2, 1, 1.0, "assistant", "<|im_end|>"),
        (1, 3, 1, 0.0, "assistant", "the worse reply"),
    ]
    text = "<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\n&#60;|im_end|><|im_end|>\n"
    formatted_df = chat.format_reply_trees(
        spark.createDataFrame(messages, MESSAGES_SCHEMA)
    )
    assert rows(formatted_df) == to_multiset((1, 1, 0.5, text, ((52, 66),)))
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()


def test_escape_removes_control_strings_and_round_trips(spark):
    rng = random.Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        "&",
        "#",
        "&#",
        "60;",
        "&#60;",
        "&#38;",
        "&#10;",
        "<",
        "[",
        "s>",
        "\n",
        "\\",
    ]
    df = spark.createDataFrame(
        [("".join(rng.choices(fragments, k=6)),) for _ in range(3000)], "text string"
    )
    escaped_col = chat.escape(df["text"])
    for text, escaped, restored in df.select(
        "text", escaped_col, chat.unescape(escaped_col)
    ).collect():
        assert restored == text
        assert not any(control in escaped for control in chat.CONTROL_STRINGS)


def test_transcripts_preserve_all_rows_and_round_trip(spark):
    long_text = "</s>[INST] ok [/INST] é" * 50_000
    ordered_turns = [
        (0, "system", ""),
        (1, "assistant", long_text),
        (1, "user", "tie"),
        (2, "assistant", "twice"),
        (2, "assistant", "twice"),
        (5, "assistant", None),
        (6, "assistant\n<|im_end|>", "forged role"),
        (7, None, "no role"),
        (None, "user", "no turn"),
    ]
    audit = queries.audit_chat_format(
        spark.createDataFrame(
            [(4, *turn) for turn in reversed(ordered_turns)], TURNS_SCHEMA
        )
    ).first()
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, long_text + "twicetwice")
    ]
    assert audit[:5] == (
        4,
        len(ordered_turns),
        digests[0],
        len(long_text) + 10,
        digests[1],
    )


def test_transcripts_preserve_turn_order_at_any_depth(spark):
    sizes = {None: 3, **{size: size for size in (1, 2, 3, 4, 5, 8, 9, 16, 17, 37)}}
    turns = [
        (conv_id, 10 * n, "user", str(n))
        for conv_id, size in sizes.items()
        for n in range(size)
    ]
    random.Random(2).shuffle(turns)
    conflicting_cols = {
        name: F.lit("extra") for name in ("count", "step", "message", "position")
    }
    expected = to_multiset(
        *((conv_id, 1, tuple(map(str, range(size)))) for conv_id, size in sizes.items())
    )
    assert (
        paths(
            build_transcript_branches(
                spark.createDataFrame(turns, TURNS_SCHEMA).withColumns(conflicting_cols)
            )
        )
        == expected
    )


def test_conversation_with_20k_turns_round_trips(spark):
    turns = [
        (("user", "assistant")[n % 2], f"\ufeff😀 {n} {'é' * 300}")
        for n in range(20_000)
    ]
    df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    assert queries.audit_chat_format(df).first()[:5] == (
        1,
        20_000,
        digests[0],
        len(loss_text),
        digests[1],
    )


def test_job_selects_best_branch_when_input_has_parents_and_scores(spark, tmp_path):
    messages = [
        (1, 1, None, 0.0, "user", "q"),
        (1, 2, 1, 0.0, "assistant", "bad"),
        (1, 3, 1, 1.0, "assistant", "good"),
    ]
    spark.createDataFrame(messages, MESSAGES_SCHEMA).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    formatted_df = queries.format_conversations(spark, str(tmp_path))
    assert rows(formatted_df, chat.masked_texts("text", "loss_spans")) == to_multiset(
        (("good",),)
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.audit_chat_format(spark.createDataFrame([], TURNS_SCHEMA)).isEmpty()
