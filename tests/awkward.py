"""Edge-case test tables. All data, including the corrupt files, is synthetic."""

import json

from tests.support import link, utc
from trialweave.schema import SHEET_HEADERS

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"

# These two characters sort in opposite orders by code point and by UTF-16 code unit.
PILL = "\N{PILL}"
WIDE_TILDE = "\N{FULLWIDTH TILDE}"

LONG_NAME = "Recombinant pegylated long-acting interferon lambda fusion protein"

MARCH = utc("2020-03-01 23:59:59")
APRIL = utc("2020-04-30 23:30")
MAY = utc("2020-05-04 00:00")


def _make_trial(raw_id, drugs, posted_at=MARCH, **fields):
    return {"raw_id": raw_id, "drugs": drugs, "posted_at": posted_at, **fields}


TRIALS = [
    _make_trial(
        link("NCT01"),
        "Alphavir, Betamab",
        title="Alphavir-based and (betamab)",
        ctl="Y",
        ma="N",
        row_ord=-7,
    ),
    _make_trial(
        link("NCT02"),
        f"alphavir,{NBSP}\tGamma-X,\x1cAlphavri",
        trial_type="Drug Repurposing",
        ctl="y",
        ma="Y ",
    ),
    _make_trial(
        "ISR-14",
        "Alphavri, ND:oxygen, nd:rest, Oxygen, ND:fixable",
        APRIL,
        trial_type="Drug Repurposing, Vaccine",
    ),
    _make_trial(
        "see " + link("N14"),
        "Plasma, plasma, PLASMA, Novelin",
        MAY,
        trial_type="Cell",
        title="Alphavirs, xAlphavir",
    ),
    _make_trial("ISR5", None, None, trial_type="Device", title=""),
    _make_trial(
        "ISR6",
        "Betamab, Shared,",
        None,
        trial_type="",
        title="Use of c++ (oral), of + and of C++ (oral)x",
    ),
    _make_trial(
        None,
        "Deltacin, Unlisted, Betamab",
        title="Deltacin 2, deltacin\N{LATIN SMALL LETTER E WITH ACUTE}",
    ),
    _make_trial("", "", trial_type=", Vaccine,"),
    _make_trial('<a href=""></a>', "Alphavir, Alphavir, -, dash"),
    _make_trial(
        link("NCT01") + " (withdrawn)",
        "Betamab ,Alphavir, Gammazole",
        title="padded; Alphavir forte",
    ),
    _make_trial(link("NCT01"), "betamab, ALPHAVIR", None),
    _make_trial(link("NCT01"), None, MAY),
    _make_trial(
        "<a href='x'>NCT07</a>",
        "A/b, B / a, b/A, a//b, /, Alphavir/ Shared /-",
        trial_type="Vaccine",
    ),
    _make_trial(
        '<a href="x"><b>NCT08</b></a>',
        "A/b, Alphavir, Betamab, Alphavyr, Aphavr, Betmaab",
        trial_type="Vaccine",
    ),
    _make_trial(
        '<a href="a<b>\nc">NCT\n09></a>\ntail',
        f"{PILL}, {WIDE_TILDE}, Gammaz{PILL}le, Circle1",
    ),
    _make_trial(
        link("NCT03"),
        f"{LONG_NAME[1:-1]}, {LONG_NAME.replace('e', 'o')}, Chain1",
        utc("1969-12-31 23:59:59.5"),
    ),
    _make_trial(
        link("NCT02"),
        'Novelin, "Quoted", Tab\there, Back\\slash, Line\nbreak',
        APRIL,
        row_ord=2**40,
    ),
    _make_trial(
        link("NCT04"),
        "Alphavir, Gamma-X, Novelin 2, aaaa, abc",
        utc("2020-02-23 23:59:59"),
        row_ord=70_000,
    ),
]


def _make_compound(name, clinical_name=None, other_names=None, **fields):
    return {
        "compound_name": name,
        "clinical_name": clinical_name,
        "other_names": other_names,
        **fields,
    }


COMPOUNDS = [
    _make_compound(
        "Alphavir",
        "Alfa",
        "AV-1, Shared",
        drug_status="Approved",
        pubchem="00123",
        viral_bait="p1",
        promising="Y",
        affinity_type="IC50, Ki",
        affinity_nm="1, 1,200, >3",
        human_target="T1, T2",
        mechanism="kinase inhibitor",
        refs="PMID:12, 10.1/AbC,  PMID:X,, ",
        biochemical_provider="https://stock.example/1",
        notes=' tab\there, "quotes", back\\slash\r\nand a break ',
    ),
    _make_compound(
        "Betamab",
        "-",
        "BETAMAB",
        affinity_type="KD, Ki",
        affinity_nm="1,000",
        human_target="T1",
        promising="N",
    ),
    _make_compound(
        "Gammazole",
        "Gamma-X",
        f"{EM_SPACE}Shared ,,Shared{NBSP}",
        drug_status="",
        pubchem="456",
        viral_bait="p1",
        affinity_nm="5, , 7, ",
        mechanism="Ca<sup>2+</sup> flux",
        refs="pmid:12",
        biochemical_provider="Acme",
    ),
    _make_compound(
        "Deltacin",
        " - ",
        "",
        drug_status="approved",
        pubchem="",
        biochemical_provider="",
        human_target="T9",
    ),
    _make_compound(
        "Alphavir",
        None,
        "Shared",
        pubchem="123",
        refs=",".join(f"r{n}" for n in range(28)),
        page="NA",
    ),
    _make_compound(
        "ALPHAVIR",
        pubchem="123\n",
        affinity_type=", EC50",
        affinity_nm="2.5, 3., 4",
        human_target="T2, T3",
    ),
    _make_compound(
        f" Padded{NBSP}",
        pubchem="0456",
        human_target=" T3, T4, T4 ",
        refs=" , ",
        promising="maybe",
    ),
    _make_compound(
        "C++ (oral)",
        pubchem="\N{ARABIC-INDIC DIGIT ONE}",
        human_target="T4",
        affinity_type=", , ",
    ),
    _make_compound(
        "+",
        pubchem="0",
        affinity_type="Ki",
        affinity_nm="0.5, 10-21",
        human_target="T1",
    ),
    _make_compound("", pubchem="000", human_target="T8"),
    _make_compound("-", None, "Dash", pubchem="-"),
    _make_compound("Alphavir forte", "ND:oxygen", pubchem="90"),
    _make_compound("ND:oxygen"),
    _make_compound("Oxygen"),
    _make_compound(LONG_NAME),
]

CORRECTIONS = [
    ("Alphavri", "Alphavir"),
    ("Oxygen", "ND:oxygen"),
    ("ND:fixable", "Betamab"),
    ("Chain1", "Chain2"),
    ("Chain2", "Chain3"),
    ("Chain3", "alfa"),
    ("Circle1", "Circle2"),
    ("Circle2", "Circle1"),
    ("Tail", "Circle1"),
    ("Itself", "Itself"),
]

IGNORED_NAMES = [
    (3, "Plasma", "protein"),
    (1, "Plasma", None),
    (4, None, "blank"),
    (5, None, None),
    (6, "alfa", "catalogued"),
    (7, "Alphavri", None),
    (8, "Novelin ", "padded"),
]

NAME_REGISTRY = [
    ("NOVELIN", "100", 2),
    ("novelin", "090", 1),
    ("Novelin", "100", 7),
    ("novelin", "5", None),
    ("novelin", "090", 1),
    ("novelin", "99", 2),
    ("unlisted", None, None),
    ("plasma", "456", None),
    ("alphavir", "123", 1),
    ("betamab", "7", 1),
    ("gammazole", "456x", 1),
    ("aaa", "8", 1),
    (LONG_NAME.upper(), "9", 1),
]

TRIAL_CODES = [
    (5, "NCT01", "late"),
    (2, "NCT03", None),
    (3, "NCT01", "early"),
    (4, "ISR6", "x"),
    (6, None, "first"),
    (7, None, None),
    (8, " NCT02", None),
    (9, "nct02", None),
    (10, "NCT04", None),
    (11, "NCT05", None),
]


def _make_intervention(intervention_type, name, description="d", **fields):
    return {
        "InterventionType": intervention_type,
        "InterventionName": name,
        "InterventionDescription": description,
        **fields,
    }


_NESTED_RECORD = {
    "z": [
        _make_intervention(
            "Drug",
            " Alphavir",
            Parts=[
                [
                    _make_intervention(
                        "Drug combination", "inner \N{GREEK SMALL LETTER BETA}"
                    )
                ]
            ],
        )
    ],
    "a/b~c": {"": _make_intervention("Drug", 7, {"InterventionName": None})},
    "m": [
        _make_intervention("Device", "mask"),
        _make_intervention("drug", "lower"),
        _make_intervention(["Drug"], "listed"),
        _make_intervention("Drug", " Alphavir"),
    ],
    "ids": [
        {"SecondaryId": "EU1"},
        {"SecondaryId": ""},
        {"SecondaryId": 4},
        {"SecondaryId": "NCT01"},
    ],
}

STUDY_RECORDS = [
    (1, "NCT01", MARCH, json.dumps(_make_intervention("Drug", "older"))),
    (2, "NCT01", MARCH, json.dumps(_NESTED_RECORD)),
    (2, "NCT01", MARCH, json.dumps(_NESTED_RECORD)),
    (3, "NCT01", APRIL, json.dumps({"Found": 0, "ok": True, "ratio": 1.5})),
    (4, "NCT01", MAY, '{"InterventionType": "Drug", "Inter'),
    (
        5,
        "NCT03",
        MAY,
        ' [{"Intervention\\u0054ype": "\\u0044rug", "SecondaryId": "EU1"}]\n',
    ),
    (6, "NCT04", MARCH, None),
    (7, "NCT04", utc("2020-03-01 23:59:59.000001"), ""),
    (8, "NCT04", utc("2020-02-24 00:00:00.9"), '"text"'),
    (9, "NCT04", MAY, "{} trailing"),
    (10, "ISR6", MAY, json.dumps(_make_intervention("Drug", "BETAMAB", ""))),
    (11, "NCT02", APRIL, "[" * 40 + "]" * 40),
]

_FEED_HEADER = b"ID\tTitle\tDrugs\tType\tCtl\tMA\tPosted"

FEED_FILES = [
    (
        "feed/windows.txt",
        APRIL,
        _FEED_HEADER + b"\t\r\n"
        b'NCT01\t"A ""quoted"" \x96 title\r"\tAlphavri, Newmab\tNA\tY\t"N/A"\t2020-05-04T00:00:00Z\t\r\n'
        b"\r\n"
        b'NCT02\t"\tNewmab\t\t\t\t2020-02-30T10:00:00Z\r\n'
        b"NCT09\tshort\r\n"
        b"NCT10\ta\tb\tc\td\te\tf\tg\ttoo long\r\n"
        b"\tno id\tNewmab\t\t\t\t2020-3-1T10:00:00Z",
    ),
    (
        "feed/latin.txt",
        MARCH,
        _FEED_HEADER
        + b"\nNCT09\tx\x96y\tNewmab\nNCT11\t\x81\tAlphavir\t\t\t\t2020-03-01T25:00:00Z\n",
    ),
    (
        "../_odd name%20+[1].txt",
        MARCH,
        b"MA\tCtl\tType\tDrugs\tDrugs\tID\tSit\xe9s\nY\tN\t\xc3\xa9\tNewmab\tsecond\tNCT09\n",
    ),
    (
        "feed/utf8.txt",
        APRIL,
        _FEED_HEADER + f"\nNCT12\t{PILL}\nNCT12\t{PILL}\n".encode(),
    ),
    (
        "feed/cut.txt",
        APRIL,
        b"note\nID\tDrug(s)\n\xe2\x82\xac\t\xe2\x82\n\xed\xa0\x80\t\rx\ry\r\r\n",
    ),
    ("feed/empty.txt", MAY, b""),
    ("feed/bare.txt", MAY, _FEED_HEADER),
    ("feed/error.txt", MAY, b"<html>\n<h1>503</h1>\n</html>"),
]

_PREAMBLE = 'Working list,tab\r\n"Edit, with care",x\r\n,Names\r\n'
_SHORT_HEADER = "Page,Compound Name,Clinical name,Other names,Drug Status"

SHEET_FILES = [
    (
        "sheet/a.csv",
        APRIL,
        _PREAMBLE + ",,\r\n" + ",".join(SHEET_HEADERS) + "\r\n"
        '1,Newmab,NA,"NEWMAB, ""N"" mab",,N/A,007\r\n'
        "Section two\r\n"
        '2,"",empty name\r\n'
        "3,NA,null name\r\n"
        '4,Broken,"open\r\n'
        '5,Bro"ken\r\n'
        "6,Overlong" + "," * 16 + "\r\n"
        ",Oxygen\r\n"
        ",Alphavir,,Shared,,Phase 1,123\r\n",
    ),
    (
        "sheet/b.csv",
        MARCH,
        _PREAMBLE
        + _SHORT_HEADER
        + ",Extra,Page\n9,Newmab, older ,,,x,10\n9,Newmab, older ,,,x,10",
    ),
    (
        "sheet/renamed.csv",
        MAY,
        _PREAMBLE + _SHORT_HEADER.replace("Other", "More") + "\n1,Rejected\n",
    ),
    ("sheet/short.csv", MAY, "only,one line"),
    ("sheet/empty.csv", MAY, ""),
]

LIST_FILES = [
    (
        "lists/a.tsv",
        "ignore",
        'Drugs\tReason\r\nPlasma\tprotein\r\nBare\r\n\r\n"A ""b"""\tN/A\nNA\t x \na\tb\tc\n\t',
    ),
    ("lists/empty.tsv", "ignore", ""),
    (
        "lists/b.csv",
        "codes",
        'NCT01,x\r\n"NCT02, ""amended""",y\n\n,z\nNA\n nct03 \n"open,1\nNCT04,a"b\n""\nNCT01\r',
    ),
]

TABLES = {
    "trials": TRIALS,
    "compounds": COMPOUNDS,
    "corrections": CORRECTIONS,
    "ignored_names": IGNORED_NAMES,
    "name_registry": NAME_REGISTRY,
    "trial_codes": TRIAL_CODES,
    "study_records": STUDY_RECORDS,
    "feed_files": FEED_FILES,
    "sheet_files": SHEET_FILES,
    "list_files": LIST_FILES,
}
