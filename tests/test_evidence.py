"""Tests for the curation worklist and registry evidence against hand-computed results. All records are synthetic."""

import json
import random
import statistics

from tests.awkward import APRIL, MARCH, MAY
from tests.support import (
    to_multiset,
    link,
    collect_as_dict,
    published,
    read_delimited,
    rows,
    run_reference_sql,
    write_tables,
)
from trialweave.operators.ordering import exact_median
from trialweave.plans.curation.triage import triage_missing_names
from trialweave.plans.records.evidence import (
    compound_dose_ranges,
    compound_trial_evidence,
)


def test_triage_assigns_first_matching_action_to_each_missing_name(spark, tmp_path):
    compounds = [
        {"compound_name": "Alphavir", "pubchem": "007"},
        {"compound_name": "Betamab", "pubchem": "8"},
    ]
    drug_names = "Brandix, Alphavirr, betamab / Alphavir/betamab, Betamap, Alphavir/Plasma, Betamab/, , Hidden, Alphavir"
    trials = [
        {"drugs": drug_names, "trial_type": "Drug Repurposing"},
        {"drugs": "Plasma, Betamap", "trial_type": "Blood"},
        {"drugs": "Plasma, Plasma, Saline"},
    ]
    registry = [("brandix", "7", None), ("BRANDIX", "8", 3), ("brandix", "99", 1)]
    registry += [("alphavirr", "5", 2), ("alphavirr", "6", 1)]
    lookups = {"name_registry": registry, "ignored_names": [(1, "Hidden", None)]}
    data_dir = write_tables(
        tmp_path / "in", compounds=compounds, trials=trials, **lookups
    )
    expected = [
        ("Plasma", 3, 1, "ignore", "Blood"),
        ("Betamap", 2, 2, "correct", "Betamab"),
        ("", 1, 3, "review", None),
        ("Alphavir/Plasma", 1, 4, "review", None),
        ("Alphavirr", 1, 5, "add_compound", "6,5"),
        ("Betamab/", 1, 6, "correct", "Betamab"),
        ("Brandix", 1, 7, "add_alias", "Betamab"),
        ("Saline", 1, 8, "ignore", None),
        ("betamab / Alphavir/betamab", 1, 9, "split", "Betamab, Alphavir, Betamab"),
    ]
    assert rows(triage_missing_names(spark, data_dir, tmp_path)) == to_multiset(
        *expected
    )
    assert run_reference_sql(triage_missing_names, data_dir) == to_multiset(*expected)
    parts = read_delimited(published(tmp_path) / "worklist")
    assert parts[0][0] == ["drug", "n_mentions", "priority", "action", "proposal"]
    assert [line[0] for part in parts for line in part[1:]] == [
        row[0] for row in expected
    ]


def test_evidence_uses_latest_matching_study_per_trial(spark, tmp_path):
    def build_study(code, sponsor="Acme", **design):
        return {
            "Study": {"Identity": {"Code": code, "Sponsor": sponsor}, "Design": design}
        }

    responses = [
        ("T1", MARCH, build_study("T1", "Old", Enrollment=1000, Phase=["Phase 4"])),
        (
            "T1",
            APRIL,
            [
                [
                    build_study("T9"),
                    build_study("T1", Enrollment="040", Masked=True, Phase=["Phase 2"]),
                ],
                build_study("T1", "B"),
            ],
        ),
        ("T1", MAY, build_study("t1", Enrollment=5)),
        (
            "T2",
            MAY,
            {
                "deep": build_study(
                    "T2",
                    "acme",
                    Enrollment=2,
                    Masked="true",
                    Phase=["Phase 5", ["Phase 4"], 3],
                )
            },
        ),
        ("T3", MAY, build_study("T3", 7, Enrollment=30.0, Masked=1, Phase="Phase 3")),
        (
            "T4",
            MAY,
            build_study("T4", Enrollment=1234567890, Phase=["Phase 3", "Phase 1"]),
        ),
        ("5", MAY, build_study(5, Enrollment=9)),
    ]
    records = [
        (fetch_id, code, fetched_at, json.dumps(doc))
        for fetch_id, (code, fetched_at, doc) in enumerate(responses)
    ]
    listings = [("T1", "Alphavir, alfa"), ("T1", "ALFA"), ("T4", "Betamab")]
    listings += [(code, "Alfa") for code in ("T2", "T3", "5")]
    compounds = [{"compound_name": name} for name in ("Alphavir", "Betamab", "Untried")]
    data_dir = write_tables(
        tmp_path,
        study_records=[*records, records[1], (99, "T2", MAY, "{")],
        trials=[{"raw_id": link(code), "drugs": drugs} for code, drugs in listings],
        compounds=[*compounds, {"compound_name": "Alphavir", "other_names": "Alfa"}],
    )
    expected = to_multiset(
        ("Alphavir", 4, 3, 1, 42, 2, 2),
        ("Betamab", 1, 1, 0, 0, 1, 3),
        ("Untried", 0, 0, 0, 0, 0, None),
    )
    assert (
        rows(compound_trial_evidence(spark, data_dir))
        == run_reference_sql(compound_trial_evidence, data_dir)
        == expected
    )


def test_doses_are_parsed_normalized_and_joined_to_all_matching_compounds(
    spark, tmp_path
):
    def build_record(fetch_id, code, name, *descriptions):
        arm = {"InterventionType": "Drug", "InterventionName": name}
        return (
            fetch_id,
            code,
            MAY,
            json.dumps(
                [{**arm, "InterventionDescription": text} for text in descriptions]
            ),
        )

    records = [
        build_record(
            1,
            "NCT01",
            " ALFA\N{NO-BREAK SPACE}",
            "5 mg/kg, then (10mg) or 99 mg",
            "500 µg",
            "10 mg\n",
            None,
        ),
        build_record(
            2,
            "NCT02",
            "Alphavir",
            "up to 2.5 mg daily",
            "7 units",
            "x5 mg",
            "5 MG",
            "5 mgs",
            "1,200 mg",
            "5 μg",
        ),
        build_record(3, "NCT03", "-", "1 mg"),
        build_record(4, "NCT04", "Alphavir", "1000 mg, but never listed"),
    ]
    data_dir = write_tables(
        tmp_path,
        study_records=records,
        trial_codes=[
            {"trial_code": code} for code in ("NCT01", "NCT02", "NCT02", "NCT03")
        ],
        compounds=[
            {"compound_name": name, "other_names": "Alfa, alfa, -"}
            for name in ("Alphavir", "Betamab")
        ],
    )
    expected = to_multiset(
        ("Alphavir", "mg", 4, 2, 0.5, 6.25, 10.0),
        ("Alphavir", "units", 1, 1, 7.0, 7.0, 7.0),
        ("Betamab", "mg", 3, 1, 0.5, 10.0, 10.0),
    )
    assert (
        rows(compound_dose_ranges(spark, data_dir))
        == run_reference_sql(compound_dose_ranges, data_dir)
        == expected
    )


def test_medians_are_exact_when_key_spans_multiple_ranges(spark):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randint(0, size)) for _ in range(size)]
        for size in (*range(1, 30), 5000, 5001)
    }
    records = [
        (0, None),
        *((key, value) for key, values in groups.items() for value in values),
    ]
    medians_df = exact_median(
        spark.createDataFrame(records, "key long, value double"),
        ["key"],
        "value",
        "median",
    )
    assert collect_as_dict(medians_df, "key", "median") == {
        key: statistics.median(values) for key, values in groups.items()
    }
