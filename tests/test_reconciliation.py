"""Test the catalog refresh and its steps on a six-row feed against hand-computed results."""

import pytest

from tests.support import to_multiset, link, collect_as_dict, rows
from trialweave.operators import aliases, audit, cleaning, display, enrich
from trialweave.operators.dedupe import dedupe_keep_first, dedupe_keep_last
from trialweave.schema import MissingColumnError

CORRECTIONS = {"Alphavri": "Alphavir"}
ONE, TWO = link("NCT01"), link("NCT02")


@pytest.fixture(scope="module")
def trials(spark):
    return spark.createDataFrame(
        [
            (1, ONE, "Alphavir, Betamab", "Repurposing", "Y", "N", None),
            (2, TWO, "alphavir,Gamma-X", "Repurposing", "N", "Y", None),
            (3, "ISR3", "Alphavri, ND:oxygen", "Repurposing, Vaccine", "y", None, None),
            (
                4,
                "see " + link("NCT04"),
                "Plasma, plasma, Novelin",
                "Cell",
                "Y",
                "Y",
                None,
            ),
            (5, "ISR5", None, "Device", "N", "N", None),
            (6, "ISR6", "Betamab, Shared,", "Vaccine", None, "N", None),
        ],
        "row_ord long, raw_id string, drugs string, trial_type string, ctl string, ma string, `a.blank` string",
    ).cache()


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(
        [
            (1, "1", "Alphavir", "Alfa", "AV-1,Shared", "Approved", "kept"),
            (2, "1", "Betamab", "-", "BETAMAB", None, None),
            (3, "2", "Gammazole", "Gamma-X", "Shared", "Preclinical", None),
            (4, "2", "Deltacin", "-", None, None, None),
        ],
        "row_ord long, page string, compound_name string, clinical_name string, other_names string,"
        " drug_status string, `Mol. weight` string",
    ).cache()


@pytest.fixture(scope="module")
def mentions(trials):
    return cleaning.extract_drug_mentions(trials, CORRECTIONS).cache()


def test_drops_only_all_null_columns(trials):
    assert cleaning.drop_empty_columns(trials).columns == trials.columns[:-1]
    assert (
        cleaning.drop_empty_columns(trials, keep=["a.blank"]).columns == trials.columns
    )


def test_flags_and_links_are_parsed_strictly(trials):
    parsed_df = cleaning.map_flags(cleaning.extract_anchors(trials)).filter(
        "row_ord BETWEEN 2 AND 4"
    )
    assert rows(parsed_df, "trial_id", "trial_url", "ctl") == to_multiset(
        ("NCT02", "https://t.example/NCT02", False),
        ("ISR3", None, None),
        ("see " + link("NCT04"), None, True),
    )


def test_mentions_keep_empty_tokens_and_exclude_non_drugs(trials, mentions):
    assert cleaning.explode_mentions(trials).count() == 13
    assert mentions.count() == 11
    assert rows(mentions.filter("row_ord IN (3, 6)"), "pos", "drug") == to_multiset(
        (0, "Alphavir"), (0, "Betamab"), (1, "Shared"), (2, "")
    )


def test_corrections_are_not_chained(spark):
    names_df = spark.createDataFrame([("a",), ("b",), ("A",), (None,)], "name string")
    assert rows(
        cleaning.correct_values(names_df, "name", {"a": "b", "b": "c"})
    ) == to_multiset(("b",), ("c",), ("A",), (None,))


def test_filter_contains_any_matches_literal_substrings(trials):
    assert rows(
        cleaning.filter_contains_any(trials, "raw_id", ["R3", "see", "I.R"]), "row_ord"
    ) == to_multiset((3,), (4,))
    assert cleaning.filter_contains_any(trials, "raw_id", []).isEmpty()


def test_shared_aliases_and_case_variants_cause_join_fanout(trials, mentions, catalog):
    alias_index_df = aliases.build_alias_index(catalog).select("alias", "compound_name")
    assert alias_index_df.count() == 12
    assert aliases.resolve_aliases(mentions, alias_index_df).count() == 14
    counts_df = audit.mention_counts(
        cleaning.count_spellings(trials, CORRECTIONS), catalog
    )
    assert rows(counts_df.filter("n_joined > 1")) == to_multiset(
        ("Betamab", 2, 4), ("Alphavir", 2, 2), ("Shared", 1, 2)
    )


def test_exact_refresh_links_trials_by_exact_compound_name(trials, catalog):
    refreshed_df = enrich.refresh_catalog(trials, catalog, CORRECTIONS)
    assert rows(refreshed_df) == to_multiset(
        (
            1,
            "Alphavir",
            "Alfa",
            "AV-1, Shared",
            "Covid trial, Approved",
            "kept",
            f"{ONE}, ISR3",
        ),
        (
            2,
            "Betamab",
            "-",
            "BETAMAB",
            "Covid trial",
            None,
            f"{ONE}, {ONE}, ISR6, ISR6",
        ),
        (3, "Gammazole", "Gamma-X", "Shared", "Preclinical", None, None),
        (4, "Deltacin", "-", "", "", None, None),
    )


def test_canonical_refresh_resolves_aliases_and_deduplicates_trials(trials, catalog):
    refreshed_df = enrich.refresh_catalog(
        trials, catalog, CORRECTIONS, match="canonical"
    )
    assert collect_as_dict(refreshed_df, "compound_name", "trials_html") == {
        "Alphavir": f"{ONE}, {TWO}, ISR3, ISR6",
        "Betamab": f"{ONE}, ISR6",
        "Gammazole": f"{TWO}, ISR6",
        "Deltacin": None,
    }


def test_refresh_fails_fast_on_invalid_input(trials, catalog):
    with pytest.raises(
        MissingColumnError,
        match="compounds lacks required column.* other_names, drug_status",
    ):
        enrich.refresh_catalog(
            trials, catalog.drop("other_names", "drug_status"), CORRECTIONS
        )
    with pytest.raises(ValueError, match="fuzzy"):
        enrich.refresh_catalog(trials, catalog, CORRECTIONS, match="fuzzy")


def test_missing_report_matches_ignore_list_exactly_and_orders_cids_by_rank(
    spark, trials, catalog
):
    ignored_df = spark.createDataFrame(
        [("Plasma",), ("Plasma",), (None,)], "drug string"
    )
    registry_df = spark.createDataFrame(
        [
            ("novelin", "100", 2),
            ("NOVELIN", "90", 1),
            ("novelin", "1", None),
            ("plasma", None, None),
        ],
        "lookup_name string, cid string, hit_rank int",
    )
    report_df = enrich.missing_report(
        trials, catalog, CORRECTIONS, ignored_df, registry_df
    )
    assert collect_as_dict(report_df, "drug", "cids") == {
        "": [],
        "Novelin": ["90", "100", "1"],
        "plasma": [],
    }


def test_case_audits_break_ties_by_name(mentions):
    assert collect_as_dict(
        audit.case_collisions(mentions), "lower_name", "spellings"
    ) == {
        "alphavir": ["Alphavir", "alphavir"],
        "plasma": ["Plasma", "plasma"],
    }
    assert rows(audit.find_top_collisions(mentions)) == to_multiset(("alphavir", 2))
    assert rows(
        audit.profile_top_collision(mentions.select("drug", "ma"))
    ) == to_multiset(("Alphavir", 2, 1), ("alphavir", 1, 1))


def test_trial_types_without_drug_mentions_are_excluded(mentions):
    assert collect_as_dict(
        audit.distinct_values(mentions, "trial_type"), "first_ord", "trial_type"
    ) == {
        1: "Repurposing",
        3: "Repurposing, Vaccine",
        4: "Cell",
        6: "Vaccine",
    }


def test_null_audit_is_false_for_empty_input(trials):
    assert rows(audit.audit_nulls(trials, ["drugs", "raw_id"])) == to_multiset(
        ("drugs", 6, 1, True), ("raw_id", 6, 0, False)
    )
    assert rows(audit.audit_nulls(trials.limit(0), ["drugs"])) == to_multiset(
        ("drugs", 0, 0, False)
    )


def test_deduplication_keeps_whole_rows_even_with_nulls(spark):
    df = spark.createDataFrame(
        [(2, "a", "second"), (1, "a", None), (3, None, "x"), (4, None, None)],
        "row_ord long, drug string, reason string",
    )
    assert rows(dedupe_keep_first(df, ["drug"])) == to_multiset(
        ("a", 1, None), (None, 3, "x")
    )
    assert rows(dedupe_keep_last(df, ["drug"])) == to_multiset(
        ("a", 2, "second"), (None, 4, None)
    )


@pytest.mark.parametrize(
    ("query", "found"),
    [
        ("approved TRIAL", {"Alphavir"}),
        ('"trial, app" nct', {"Alphavir"}),
        ('"betamab covid"', set()),
        ("href", set()),
        ("", {"Alphavir", "Betamab"}),
    ],
)
def test_search_matches_only_visible_text_within_cells(spark, query, found):
    view_df = spark.createDataFrame(
        [("Alphavir", "Covid trial, Approved", ONE), ("Betamab", "Covid trial", None)],
        "name string, status string, links string",
    )
    assert {
        row.name
        for row in display.search_rows(view_df, query, view_df.columns).collect()
    } == found
