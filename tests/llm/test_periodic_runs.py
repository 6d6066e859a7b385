"""Tests that run detection with synchronising sets matches a brute-force search. All texts are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    prose,
    split_words,
)
from tests.support import to_multiset, get_physical_plan, rows
from trialweave.llm import queries
from trialweave.llm.periodic_runs import collapse_periodic_runs, find_periodic_runs
from trialweave.llm.synchronising_sets import (
    WindowLabels,
    find_runs,
    build_synchronising_set,
)


def reference_runs(sequence, min_length=2):
    """Return each run's start, length and smallest period by comparing the sequence with every shift of itself."""
    symbols = np.unique(np.array(list(sequence), object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(symbols) // 2 + 1):
        breaks = [
            -1,
            *np.flatnonzero(symbols[period:] != symbols[:-period]),
            len(symbols) - period,
        ]
        for i in np.flatnonzero(np.diff(breaks) > period):
            periods.setdefault(
                (int(breaks[i]) + 1, int(breaks[i + 1]) + period), period
            )
    runs = [
        (start, end - start, period)
        for (start, end), period in periods.items()
        if end - start >= min_length
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_report(words):
    """Return the expected ``audit_periodic_runs`` output for a text with these words."""
    runs = reference_runs(words, 12)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    collapsed_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed_text)
    )
    return (
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if longest else [None] * 4),
        *digests,
    )


def actual_runs(text):
    runs = find_runs(np.array(list(map(ord, text)), np.int64))
    return list(zip(runs.starts.tolist(), runs.lengths.tolist(), runs.periods.tolist()))


def fibonacci_word(n_steps):
    previous, current = "a", "ab"
    for _ in range(n_steps):
        previous, current = current, current + previous
    return current


NESTED_REPEATS = st.recursive(
    st.text("abc", min_size=1, max_size=5),
    lambda inner: st.lists(inner, min_size=2, max_size=3).map("".join)
    | st.builds(
        lambda unit, extra: (unit * 60)[: 2 * len(unit) + extra],
        inner,
        st.integers(-1, 50),
    ),
    max_leaves=8,
)


@settings(database=None, deadline=None, max_examples=400)
@given(NESTED_REPEATS | st.text("ab", max_size=120))
def test_runs_match_brute_force(text):
    assert actual_runs(text) == reference_runs(text)


@pytest.mark.parametrize(
    "text",
    [
        fibonacci_word(14),
        "".join("ab"[pos.bit_count() % 2] for pos in range(1024)),
        "a" * 1000,
        ("a" * 150 + "b") * 3,
        ("ab" * 200 + "a") * 2,
        ("abcde" * 70 + "abc") * 3,
        "abc" * 90 + "bca" * 130,
    ],
    ids=[
        "fibonacci",
        "thue-morse",
        "one symbol",
        "rare break",
        "phase shift",
        "longer phase shift",
        "uneven halves",
    ],
)
def test_runs_match_brute_force_on_highly_repetitive_sequences(text):
    assert actual_runs(text) == reference_runs(text)


def test_run_requires_two_full_periods():
    rng = random.Random(1)
    for period in range(1, 400):
        unit = "".join(map(chr, rng.sample(range(256, 2000), period)))
        assert actual_runs(f"x{unit}{unit}y") == [(1, 2 * period, period)]
        assert actual_runs(f"x{unit}{unit[:-1]}y") == []


def test_synchronising_set_is_consistent_and_sparse_with_bounded_gaps():
    level = 4
    tau = 16
    unit = np.random.default_rng(2).integers(0, 50, 3000)
    symbols = np.concatenate([unit, [99], unit])
    runs = find_runs(symbols)
    selected = build_synchronising_set(
        WindowLabels(symbols), level, runs.take(runs.lengths >= tau)
    )
    membership_by_window = defaultdict(set)
    for pos in range(len(symbols) - 2 * tau + 1):
        membership_by_window[symbols[pos : pos + 2 * tau].tobytes()].add(
            pos in selected
        )
    assert all(len(flags) == 1 for flags in membership_by_window.values())
    assert len(selected) < 3 * len(symbols) / tau
    assert np.diff(selected[selected < len(unit)]).max() <= tau


def test_report_matches_reference_on_periodic_and_edge_case_rows(spark):
    rng, records = random.Random(4), list(EDGE_CASE_ROWS)
    for doc_id in range(150):
        units = (
            rng.choices(["a", "A", "é", "a."], k=rng.randint(1, 30))
            for _ in range(rng.randint(1, 3))
        )
        words = [word for unit in units for word in (unit * 20)[: rng.randint(1, 90)]]
        records.append(
            (
                doc_id,
                "".join(rng.choice([" ", "\n", "\t\x0b "]) + word for word in words),
            )
        )
    # Identical texts in adjacent rows must not form a run. Document 201 has a tie for the longest run.
    records += [(200, prose(1, 40)), (200, prose(1, 40)), (201, "a b " * 6 + "c " * 12)]
    expected = Counter(
        (doc_id, *reference_report(split_words(text))) for doc_id, text in records
    )
    assert (
        rows(queries.audit_periodic_runs(documents(spark, records, n_partitions=1)))
        == expected
    )


def test_finds_long_period_and_trailing_runs_in_long_text(spark):
    prefix = random_words("lead", 100_000)
    unit = random_words("unit", 70_001)
    docs = documents(
        spark,
        [(1, " ".join([*prefix, *unit, *unit, *unit[:5], "end", *["ha"] * 50_000]))],
    )
    result = find_periodic_runs(docs).first()
    assert result.runs == [(100_000, 140_007, 70_001), (240_008, 50_000, 1)]
    assert (result.n_dropped, result.text.split()) == (
        70_006 + 49_999,
        [*prefix, *unit, "end", "ha"],
    )


def test_collapse_preserves_other_text_and_columns_without_shuffle(spark):
    docs = documents(
        spark,
        [(1, "é\tstart\n" + "go on " * 7 + "stop\n"), (2, "no no no"), *EDGE_CASE_ROWS],
    )
    expected = documents(
        spark, [(1, "é\tstart\ngo on  stop\n"), (2, "no no no"), *EDGE_CASE_ROWS]
    )
    assert rows(collapse_periodic_runs(docs)) == rows(expected)
    assert rows(
        find_periodic_runs(docs, min_words=3).filter("doc_id = 2"), "runs"
    ) == to_multiset((((0, 3, 1),),))
    assert get_physical_plan(collapse_periodic_runs(docs)).count(
        "Exchange"
    ) == get_physical_plan(docs).count("Exchange")


def test_empty_input_returns_no_rows(spark):
    assert queries.audit_periodic_runs(documents(spark, [])).isEmpty()
