"""Test that estimates stay within their error bounds on inputs that exceed sketch capacity."""

import random
from collections import Counter

import pytest

from tests.support import published, utc, write_tables
from trialweave.plans.insights import sketches


def test_approx_trial_counts_are_deduplicated_across_months(spark, tmp_path):
    trial_counts = {"hot": 20_000, "warm": 900, "cold": 3}
    months = [utc("2020-01-31 23:00"), utc("2020-02-01"), None]
    trials = [
        {"raw_id": str(trial_id or ""), "drugs": f"{name.upper()},", "posted_at": month}
        for name, count in trial_counts.items()
        for trial_id in range(count)
        for month in months
    ]
    data_dir = write_tables(tmp_path / "in", trials=[*trials, {"drugs": "without id"}])
    results = sketches.approx_trials_per_drug(
        spark, data_dir, tmp_path / "out"
    ).collect()
    assert {row.lower_name: row.n_mentions for row in results} == {
        name: 3 * count for name, count in trial_counts.items()
    }
    assert {row.lower_name: row.approx_trials for row in results} == pytest.approx(
        trial_counts, rel=0.05
    )
    assert (
        spark.read.parquet(
            str(published(tmp_path / "out") / "monthly_sketches")
        ).count()
        == 9
    )


def test_detects_frequent_drugs_in_long_tail_distribution(spark, tmp_path):
    counts = Counter({"Hot": 30_000, "": 700, "Just": 200, "Between": 150, "Rare": 99})
    counts.update(f"tail{i}" for i in range(100_000 - counts.total()))
    names = list(counts.elements())
    random.Random(9).shuffle(names)
    data_dir = write_tables(tmp_path, trials=[{"drugs": name} for name in names])
    results = sketches.approx_frequent_drugs(spark, data_dir).collect()
    assert {row.drug for row in results} - {"Between"} == {"Hot", "", "Just"}
    assert all(
        row.n_total == 100_000 and abs(row.approx_mentions - counts[row.drug]) <= 50
        for row in results
    )


def test_quantiles_skip_non_numeric_values(spark, tmp_path):
    values = random.Random(10).sample(range(1, 60_001), 60_000)
    compounds = [
        {
            "compound_name": "c",
            "affinity_type": "Ki",
            "affinity_nm": f"{value:,}, >5, 1-2",
        }
        for value in values
    ]
    compounds.append({"compound_name": "untyped", "affinity_nm": "1"})
    (result,) = sketches.approx_affinity_quantiles(
        spark, write_tables(tmp_path, compounds=compounds)
    ).collect()
    assert (result.measure, result.n_values) == ("Ki", 60_000)
    assert (result.p10, result.p50, result.p90) == pytest.approx(
        (6_000, 30_000, 54_000), abs=60
    )
