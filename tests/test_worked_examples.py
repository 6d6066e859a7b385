"""Tests that compare job output on a small synthetic dataset with hand-computed expected rows."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.support import to_multiset, link, rows, utc, write_tables
from trialweave.jobs import all_jobs

MARCH_2 = utc("2020-03-02")
MARCH_31 = utc("2020-03-31 23:30")
APRIL_1 = utc("2020-04-01")
MARCH, APRIL = date(2020, 3, 1), date(2020, 4, 1)
TRIAL_LINK = link("NCT01")
RECORD = json.dumps(
    [
        {"InterventionType": "Drug", "InterventionName": name}
        for name in (" ALPHAVIR", "Zinc")
    ]
)
BASE_URL = "https://chem.example"


def _rows(columns, *records):
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


TABLES = {
    "trials": _rows(
        "raw_id drugs trial_type ctl ma posted_at",
        (TRIAL_LINK, "Alphavir, Betamab", "Antiviral", "Y", "N", MARCH_2),
        ("NCT02", "alphavir, Shared, Plasma", "Antiviral, Cell", "Y", "N", MARCH_31),
        (TRIAL_LINK, "Alphavri, Alfa, ND:rest", "Antiviral", "Y", "y", APRIL_1),
        (
            None,
            "Alfa/x, X / alfa, Alfa/x, Novelin, novelin, novelin",
            None,
            None,
            None,
            None,
        ),
    ),
    "compounds": [
        {
            "compound_name": "Alphavir",
            "clinical_name": "Alfa",
            "other_names": "AV-1,Shared",
            "pubchem": "012",
            "drug_status": "Approved",
            "affinity_type": "IC50, Ki",
            "affinity_nm": "1,200, >3, 900",
            "human_target": "T1, T2",
            "viral_bait": "nsp1",
            "refs": "PMID:1, Doi",
            "mechanism": "blocker",
            "clinical_provider": "Acme",
            "biochemical_provider": "https://stock.example/1",
        },
        {
            "compound_name": "Betamab",
            "clinical_name": "-",
            "other_names": "SHARED",
            "pubchem": "12",
            "affinity_type": "IC50, KD",
            "affinity_nm": "5",
            "human_target": "T1",
            "viral_bait": "nsp1",
            "refs": "PMID:1,PMID:1",
        },
        {
            "compound_name": "Gammazole ",
            "pubchem": "",
            "affinity_nm": "7",
            "human_target": "T3",
            "viral_bait": "nsp1",
            "biochemical_provider": "Labs",
        },
    ],
    "corrections": [("Alphavri", "Alphavir"), ("Alpha", "Alphavri"), ("Alffa", "ALFA")],
    "ignored_names": _rows(
        "drug", ["Plasma"], ["Plasma"], [None], ["Alfa"], ["Alphavri"], ["Never"]
    ),
    "name_registry": [
        ("NOVELIN", "0012", 3),
        ("novelin", "12", 2),
        ("plasma", "99", 1),
    ],
    "trial_codes": _rows("trial_code", ["NCT01"], ["nct01"], ["NCT01"], ["NCT02"]),
    "study_records": [
        (1, "NCT01", MARCH_2, RECORD),
        (2, "NCT01", APRIL_1, "{"),
        (2, "NCT01", APRIL_1, "{"),
    ],
    "feed_files": [
        ("late", APRIL_1, b"ID\tDrugs\tType\tCtl\tMA\nT2\tAlphavri\t\xc3\xa9\n"),
        (
            "soon",
            MARCH_31,
            b"ID\tDrugs\tType\tCtl\tMA\r\nT1\tAlphavir\t\xe9\r\nT3\t\t\xc3\xa9\r\n",
        ),
    ],
    "sheet_files": [
        (
            "tab",
            APRIL_1,
            "\n\n\nPage,Compound Name,Clinical name,Other names,Drug Status,Affinity (nM),Human Target,Viral Bait\n"
            ",Gammazole ,,,Phase 1,7,T4,nsp1\n",
        )
    ],
    "list_files": [
        (
            "names",
            "ignore",
            'Drugs\tReason\r\nPlasma\r\n\r\n"A ""b"""\tN/A\nNA\t x\na\tb\tc\n',
        ),
        ("codes", "codes", 'NCT01,x\r\n"nct02, b"\n\n,y\n"open\nNA'),
    ],
}

IC50, KI = "IC<sub>50</sub>", "K<sub>i</sub>"

EXPECTED = {
    "catalog_view": [
        (
            1,
            "Alphavir",
            f"{BASE_URL}/image/imgsrv.fcgi?cid=012",
            "Alfa",
            "Acme",
            "Covid trial, Approved",
            f"{BASE_URL}/compound/012",
            "AV-1, Shared",
            f"{IC50} = 1,200<br/>{KI} = >3<br/>{IC50} = 900",
            "T1, T2",
            "nsp1",
            "blocker",
            f"{TRIAL_LINK}, {TRIAL_LINK}",
            "pmid:1, Doi",
        ),
        (
            2,
            "Betamab",
            f"{BASE_URL}/image/imgsrv.fcgi?cid=12",
            "Betamab",
            None,
            "Covid trial",
            f"{BASE_URL}/compound/12",
            "SHARED",
            f"{IC50} = 5",
            "T1",
            "nsp1",
            None,
            TRIAL_LINK,
            "pmid:1, pmid:1",
        ),
        (
            3,
            "Gammazole ",
            None,
            "Gammazole ",
            None,
            None,
            None,
            None,
            " = 7",
            "T3",
            "nsp1",
            None,
            None,
            None,
        ),
    ],
    "classify_providers": [
        (1, "Alphavir", "vendor", "ZINC Vendors", "https://stock.example/1"),
        (
            2,
            "Betamab",
            "fallback",
            "Pubchem Vendors",
            f"{BASE_URL}/compound/12#section=Chemical-Vendors",
        ),
        (3, "Gammazole ", "named", "provider:Labs", None),
    ],
    "derive_links": [
        (1, "012", f"{BASE_URL}/image/imgsrv.fcgi?cid=012", f"{BASE_URL}/compound/012"),
        (2, "12", f"{BASE_URL}/image/imgsrv.fcgi?cid=12", f"{BASE_URL}/compound/12"),
        (3, "", None, None),
    ],
    "fill_display_names": [
        (1, "Alphavir", "Alfa"),
        (2, "Betamab", "Betamab"),
        (3, "Gammazole ", "Gammazole "),
    ],
    "summarize_measurements": [
        (1, f"{IC50} = 1,200, {KI} = >3, {IC50} = 900"),
        (2, f"{IC50} = 5"),
        (3, " = 7"),
    ],
    "refresh_catalog_from_files": [
        (
            "tab",
            5,
            "Gammazole ",
            "",
            "",
            None,
            "Phase 1",
            None,
            None,
            None,
            "7",
            "T4",
            "nsp1",
            *[None] * 6,
        )
    ],
    "audit_encoding": [
        (MARCH, "ID", 2, 0, 0, None),
        (MARCH, "Drugs", 1, 0, 0, None),
        (MARCH, "Type", 2, 2, 1, "C3A9"),
        (APRIL, "ID", 1, 0, 0, None),
        (APRIL, "Drugs", 1, 0, 0, None),
        (APRIL, "Type", 1, 1, 0, "C3A9"),
    ],
    "load_ignore_lists": [
        ("names", 2, "Plasma", None),
        ("names", 4, 'A "b"', None),
        ("names", 5, None, " x"),
    ],
    "load_code_lists": [
        ("codes", 1, "NCT01", True),
        ("codes", 2, "nct02, b", False),
        ("codes", 4, None, False),
        ("codes", 6, "NA", False),
    ],
    "sheet_cell_changes": [
        ("Gammazole ", "drug_status", None, "Phase 1", "tab", 5),
        ("Gammazole ", "human_target", "T3", "T4", "tab", 5),
        ("Gammazole ", "biochemical_provider", "Labs", None, "tab", 5),
    ],
    "trial_drug_changes": [
        (3, "alfa", "NCT01", 1, "added"),
        (3, "betamab", "NCT01", 1, "removed"),
    ],
    "mention_coverage": [
        (MARCH, 5, 4, 1, 0, 0, 0.8),
        (APRIL, 2, 2, 0, 0, 0, 1.0),
        (None, 6, 0, 0, 6, 4, 0.0),
    ],
    "resolve_combination_parts": [
        ("Alfa/x", 0, "Alfa", 1, "Alphavir"),
        ("Alfa/x", 1, "x", 0, None),
        ("X / alfa", 0, "X", 0, None),
        ("X / alfa", 1, "alfa", 1, "Alphavir"),
    ],
    "stale_ignore_entries": [
        (1, "Plasma", 1, "active"),
        (2, "Plasma", 1, "repeat"),
        (3, None, 0, "blank"),
        (4, "Alfa", 1, "catalogued"),
        (5, "Alphavri", 0, "corrected"),
        (6, "Never", 0, "unused"),
    ],
    "correction_usage": [
        ("Alphavri", "Alphavir", 1, APRIL_1, "name", False),
        ("Alpha", "Alphavri", 0, None, "nothing", True),
        ("Alffa", "ALFA", 0, None, "alias", False),
    ],
    "suggest_case_corrections": [
        ("alphavir", "Alphavir", "catalog", 1),
        ("Novelin", "novelin", "majority", 1),
    ],
    "combination_variants": [
        ("Alfa/x", "alfa/x", 2, "Alfa/x"),
        ("X / alfa", "alfa/x", 1, "Alfa/x"),
    ],
    "alias_conflicts": [
        ("shared", "Alphavir", 2, False),
        ("shared", "Betamab", 2, False),
    ],
    "validate_catalog": [
        (1, "shared_identifier", "Alphavir"),
        (2, "shared_identifier", "Betamab"),
        (2, "surplus_types", "Betamab"),
        (3, "padded_name", "Gammazole "),
        (3, "untyped_values", "Gammazole "),
    ],
    "suggest_aliases_by_identifier": [
        ("Novelin", 1, "Alphavir", 2),
        ("Novelin", 2, "Betamab", 2),
        ("novelin", 1, "Alphavir", 2),
        ("novelin", 2, "Betamab", 2),
    ],
    "attach_documents": [(1, "NCT01", 2, APRIL_1, "{"), (3, "NCT01", 2, APRIL_1, "{")],
    "compare_feed_with_records": [
        ("NCT01", "alphavir", "both"),
        ("NCT01", "betamab", "feed"),
        ("NCT01", "alfa", "feed"),
        ("NCT01", "zinc", "record"),
    ],
    "compound_trial_links": [
        ("Alphavir", "NCT01", 1, "exact"),
        ("Alphavir", "NCT02", 2, "case"),
        ("Betamab", "NCT01", 1, "exact"),
        ("Betamab", "NCT02", 2, "alias"),
    ],
    "lost_alias_trials": [
        ("Alphavir", "alphavir", 1, 1),
        ("Alphavir", "Shared", 1, 1),
        ("Alphavir", "Alfa", 1, 0),
        ("Betamab", "Shared", 1, 1),
    ],
    "monthly_compound_trials": [("Alphavir", MARCH, 2, 2), ("Betamab", MARCH, 2, 2)],
    "top_drugs_per_type": [
        ("Antiviral", 1, "alphavir", 2),
        ("Antiviral", 2, "alfa", 1),
        ("Antiviral", 3, "betamab", 1),
        ("Antiviral", 4, "plasma", 1),
        ("Antiviral", 5, "shared", 1),
        ("Cell", 1, "alphavir", 1),
        ("Cell", 2, "plasma", 1),
        ("Cell", 3, "shared", 1),
    ],
    "trial_design_summary": [
        (0, "Antiviral", True, None, 1),
        (0, "Antiviral, Cell", True, False, 1),
        (1, "Antiviral", True, None, 1),
        (1, "Antiviral, Cell", True, None, 1),
        (2, "Antiviral", None, None, 1),
        (2, "Antiviral, Cell", None, False, 1),
        (3, "Antiviral", None, None, 1),
        (3, "Antiviral, Cell", None, None, 1),
        (4, None, True, None, 1),
        (4, None, True, False, 1),
        (5, None, True, None, 2),
        (6, None, None, None, 1),
        (6, None, None, False, 1),
        (7, None, None, None, 2),
    ],
    "best_binders_per_target": [
        ("T1", "IC50", 1, "Betamab", 5.0),
        ("T1", "IC50", 2, "Alphavir", 900.0),
        ("T2", "IC50", 1, "Alphavir", 900.0),
    ],
    "bait_trial_coverage": [("nsp1", 3, 3, 2, 2)],
    "citation_counts": [("pmid:1", 3, 2, 1), ("Doi", 1, 1, 0)],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently and yield their futures, keyed by job name."""
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda job: rows(job(spark, data_dir)), all_jobs()[name])
            for name in job_names
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == to_multiset(*EXPECTED[name])
