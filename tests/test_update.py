"""Tests for ``run_data_update``: edge-case rows and I/O volume."""

import pytest

from tests.support import (
    to_multiset,
    measure_io_bytes,
    link,
    get_physical_plan,
    published,
    read_delimited,
    rows,
    settings,
    write_tables,
)
from trialweave.operators.cleaning import get_top_spellings, aggregate_mentions
from trialweave.plans.publishing.update import run_data_update

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def output(output_dir, table_name):
    return [
        tuple(row)
        for part in read_delimited(published(output_dir) / table_name)
        for row in part[1:]
    ]


def measure_update_io(spark, data_dir, **tables):
    with settings(spark, NO_BROADCAST_CONF):
        return measure_io_bytes(
            spark, lambda: run_data_update(spark, write_tables(data_dir, **tables))
        )


@pytest.mark.parametrize("opening_rows", [3, 1000])
def test_trial_types_are_ordered_by_first_mention_anywhere_in_feed(
    spark, tmp_path, monkeypatch, opening_rows
):
    monkeypatch.setattr(
        "trialweave.plans.publishing.update._OPENING_ROWS", opening_rows
    )
    trial_rows = [
        (9, "Late", "A"),
        (None, "Late", "A"),
        (1, "Late", "Mask, ND:Gown"),
        (2, None, "A"),
        (3, "Early", ""),
        (3, "Early", ""),
        (4, "Never", None),
        (5, "Never", "Mask"),
        (6, "Corrected", "ND:Serum"),
        (7, None, "B"),
        (8, "Early", "B"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        trials=[
            dict(zip(("row_ord", "trial_type", "drugs"), row)) for row in trial_rows
        ],
        corrections=[("Mask", "ND:Mask"), ("ND:Serum", "Serum")],
    )
    run_data_update(spark, data_dir, tmp_path / "out")
    assert output(tmp_path / "out", "trial_types") == [
        ("", "2"),
        ("Early", "3"),
        ("Corrected", "6"),
        ("Late", "9"),
    ]


def test_spellings_are_not_shuffled_per_trial_type(spark, tmp_path):
    def measure_io(n_types):
        trials = [
            {"drugs": f"Drug {n // 100}", "trial_type": f"Type {n % n_types}"}
            for n in range(100_000)
        ]
        return measure_update_io(spark, tmp_path / str(n_types), trials=trials)

    assert measure_io(100) < 1.5 * measure_io(1)


def test_join_does_not_shuffle_hot_key_mentions(spark, tmp_path):
    def measure_io(n_rows):
        trials = [
            {"raw_id": link(f"T{n}"), "drugs": "Placebo" if n else "A"}
            for n in range(n_rows)
        ]
        return measure_update_io(
            spark,
            tmp_path / str(n_rows),
            trials=trials,
            compounds=[{"compound_name": "A"}],
        )

    assert measure_io(50_000) < 1.5 * measure_io(2000)


@pytest.mark.parametrize(
    "most",
    [1, 4, 1000],
    ids=["none is common", "one is common", "all repeated ones are common"],
)
def test_links_preserve_feed_order_for_any_hot_key_limit(
    spark, tmp_path, monkeypatch, most
):
    monkeypatch.setattr("trialweave.operators.skew.MAX_COMMON_KEYS", most)
    trial_rows = [
        ("T1", "A, A"),
        ("T2", "Ay"),
        (None, "A"),
        ("T3", None),
        ("T4", "ND:a, B"),
        ("T1", "A,"),
        ("", "Ay, C"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        trials=[{"raw_id": raw_id, "drugs": drugs} for raw_id, drugs in trial_rows],
        corrections=[
            ("Ay", "A"),
            ("ND:a", "A"),
            ("B", "ND:b"),
            ("C", "B"),
            ("C", "B"),
            (None, "A"),
        ],
        compounds=[{"compound_name": name} for name in ("A", "B", "D", "", None)],
    )
    run_data_update(spark, data_dir, tmp_path / "out")
    links = to_multiset(
        *((row[1], row[-1]) for row in output(tmp_path / "out", "catalog"))
    )
    assert links == to_multiset(
        ("A", "T1, T1, T2, T4, T1, "), ("B", ", "), ("D", ""), ("", "T1"), ("", "")
    )


@pytest.mark.parametrize("n_rare", [0, 1000])
def test_top_spellings_do_not_grow_with_cardinality(spark, monkeypatch, n_rare):
    monkeypatch.setattr("trialweave.operators.skew.MAX_COMMON_KEYS", 10)
    trials_df = spark.createDataFrame(
        [(f"A, D{n}, D{n}",) for n in range(n_rare)], "drugs string"
    )
    assert rows(get_top_spellings(aggregate_mentions(trials_df, {}))) == (
        to_multiset(("A",)) if n_rare else to_multiset()
    )


def test_name_audits_only_sort_materialized_results(spark, tmp_path, monkeypatch):
    audits = {}
    monkeypatch.setattr(
        "trialweave.plans.publishing.update.preview", audits.__setitem__
    )
    compounds = [{"compound_name": "A", "other_names": "a, Bee"}] * 2 + [
        {"compound_name": None}
    ]
    trials = [{"drugs": drugs} for drugs in ("A, a, A", None, "BEE,", "C")]
    with settings(spark, NO_BROADCAST_CONF):
        run_data_update(
            spark, write_tables(tmp_path, trials=trials, compounds=compounds)
        )
        assert [
            get_physical_plan(audits[name]).count("Exchange")
            for name in ("mention_counts", "case_collisions")
        ] == [1, 1]
    assert rows(audits["mention_counts"]) == to_multiset(
        ("A", 2, 8), ("a", 1, 4), ("BEE", 1, 2), ("", 1, 1), ("C", 1, 1)
    )
    assert rows(audits["case_collisions"]) == to_multiset(("a", 2, "A|a"))
