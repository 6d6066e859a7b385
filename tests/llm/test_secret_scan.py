"""Tests for detecting assigned secrets by pattern and bare secrets by learned format. All credentials are fake."""

import hashlib
import math
import random
import string
from collections import Counter, defaultdict

import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import rows
from trialweave.llm import queries, secret_scan
from trialweave.llm.credential_formats import SamplingConfig
from trialweave.llm.grammars import infer_automaton

HEX = "0123456789abcdef"


def make_fake_key(
    seed, prefix="zq_", letters=string.ascii_letters + string.digits, length=30
):
    return prefix + "".join(random.Random(seed).choices(letters, k=length))


def secrets_by_text(spark, texts, credentials=None):
    docs = documents(spark, list(enumerate(texts)))
    result = (
        secret_scan.find_secrets(docs, secret_scan.learn_formats(docs, credentials))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, texts[row.doc_id][span.start : span.end]) for span in row.secrets]
        for row in result
    ]


def test_automaton_models_prefix_as_chain_and_random_suffix_as_loop():
    automaton = infer_automaton(
        [make_fake_key(seed, letters=HEX) for seed in range(300)], 67
    )
    assert len(automaton.states) == 4
    assert automaton.bits(make_fake_key(1000, letters=HEX)) == pytest.approx(
        30 * 4 + 6.4, abs=2
    )
    assert automaton.bits(make_fake_key(1000, "qz_", HEX)) > 150


def test_states_with_different_suffixes_are_not_merged():
    automaton = infer_automaton(["xa1"] * 100 + ["ya2"] * 100, 67)
    assert automaton.bits("xa1") < 2 < 10 < automaton.bits("xa2")


def test_merged_state_transition_counts_match_replayed_examples():
    formats = [("zq_", "01"), ("zq-live-", HEX)]
    examples = [
        make_fake_key(seed, *formats[seed % 2], seed % 9 + 8) for seed in range(400)
    ]
    automaton = infer_automaton(examples, 67)
    counts = defaultdict(Counter)

    def trace(text):
        state = 0
        for symbol in (*text, ""):
            yield state, symbol
            state = automaton.states[state].moves[symbol][1]

    for state, symbol in (
        transition for example in examples for transition in trace(example)
    ):
        counts[state][symbol] += 1
    for text in examples[:20]:
        probs = (
            (counts[state][symbol] + 0.05) / (counts[state].total() + 0.05 * 68)
            for state, symbol in trace(text)
        )
        assert automaton.bits(text) == pytest.approx(-math.log2(math.prod(probs)))
    # Each random suffix gets its own loop, whose bits per character reflect the entropy of its alphabet.
    assert (
        automaton.bits("zq_" + "01" * 50) / 100
        < 1.5
        < 4
        < automaton.bits("zq-live-" + "01" * 50) / 100
        < 4.5
    )


def test_patterns_return_ordered_code_point_spans(spark):
    hex_key = make_fake_key(1, "", HEX, 24)
    access_key = "AKIA" + "X7" * 8
    cases = {
        f'é😀 "API_Key" : "{hex_key}"': [("assign", hex_key), ("hex", hex_key)],
        f"{access_key} passwd=abc.de": [("access", access_key), ("assign", "abc.de")],
        "token=token: abcdefg secret = short": [],
        "to\N{KELVIN SIGN}en=abcdefg token\t=abcdefg": [],
    }
    assert secrets_by_text(spark, list(cases)) == list(cases.values())


def test_report_lists_full_matches_but_only_values_are_redacted(spark, tmp_path):
    # In the second text the key's name begins inside a run of hexadecimal digits.
    docs = documents(
        spark,
        [
            (1, f'é token = "{HEX * 2}"'),
            (2, f"{HEX * 2}apikey=AKIA{'X7' * 8}"),
            (3, None),
        ],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spans = ["assign:2:43,hex:11:43", "hex:0:33,assign:32:59,access:39:59", ""]
    digests = [hashlib.sha256(doc_spans.encode()).hexdigest() for doc_spans in spans]
    expected = zip([1, 2, 3], [1, 1, 0], [0, 1, 0], [1, 1, 0], digests, spans)
    assert sorted(queries.scan_for_secrets(spark, str(tmp_path)).collect()) == list(
        expected
    )
    redacted = secret_scan.redact_secrets(docs, secret_scan.learn_formats(docs))
    assert redacted.filter("doc_id = 1").first().text == 'é token = "[REDACTED]"'


def test_formats_learned_from_assignments_detect_bare_keys_without_false_positives(
    spark,
):
    assignments = [
        f'{prose(seed, 20)} api_key = "{make_fake_key(seed)}"' for seed in range(150)
    ]
    bare_key_texts = [
        f"é {prose(seed, 20)} ({make_fake_key(seed)})." for seed in range(1000, 1100)
    ]
    clean = [
        "internationalization 4111111111111111 docs/getting-started/index.html some_long_variable_name_2"
    ]
    findings = secrets_by_text(
        spark,
        [*bare_key_texts, *clean, *assignments, "password = correcthorsebatterystaple"],
    )
    assert (
        sum(
            secrets == [("format", make_fake_key(seed))]
            for seed, secrets in enumerate(findings[:100], 1000)
        )
        >= 95
    )
    assert findings[100] == []


def test_detects_keys_of_any_length_and_ignores_identifiers(spark):
    rng = random.Random(1)
    parts = "user session cache next value store http client config auth id get max retry count v2 utf8 a b".split()

    def make_identifier():
        words = rng.sample(parts, rng.randint(2, 4))
        snake = "_".join(words)
        camel = words[0] + "".join(map(str.title, words[1:]))
        return rng.choice(
            [
                f"self.{snake}",
                snake,
                camel,
                f"os.environ.{snake.upper()}",
                "/".join(words),
            ]
        )

    formats = [("zq_", 9), ("wv-", 297), ("eyJ", 997), ("", 40)]
    assignments = [
        f"token = {make_fake_key(seed, prefix, length=n)}"
        for prefix, n in formats
        for seed in range(150)
    ]
    code = [f"{prose(seed, 20)} token = {make_identifier()}" for seed in range(600)]
    bare_keys = [
        make_fake_key(seed, prefix, length=n)
        for prefix, n in formats
        for seed in range(1000, 1100)
    ]
    clean = [f"result = {make_identifier()} + 1" for _ in range(1000)]
    findings = secrets_by_text(
        spark, [*(f"use {key}." for key in bare_keys), *clean, *assignments, *code]
    )
    hits_by_length = Counter(
        len(key)
        for key, secrets in zip(bare_keys, findings)
        if secrets == [("format", key)]
    )
    # Keys with only nine random characters occasionally resemble the random words in the corpus.
    assert hits_by_length.pop(12) >= 95 and hits_by_length == {
        300: 100,
        1000: 100,
        40: 100,
    }
    assert [
        text for text, secrets in zip(clean, findings[len(bare_keys) :]) if secrets
    ] == []


def test_formats_are_never_dropped_silently(spark):
    texts = [f"token = self.a_b_{letter}" for letter in string.ascii_lowercase] + [
        "secret: " + make_fake_key(1)
    ]
    pins = [("pin", make_fake_key(seed, "", string.digits, 8)) for seed in range(40)]
    pins = spark.createDataFrame(pins, "kind string, token string")
    docs = documents(spark, list(enumerate(texts)))
    model = secret_scan.learn_formats(docs, pins)
    assert model.formats == [] and model.rejected == {
        "assign/sel": "its examples read as words or identifiers",
        "assign/[Aa9]{32,}": "it has only 1 example(s)",
        "pin/[9]{8,}": "it tells only 0 of 10 held-out examples from ordinary text",
    }
    with pytest.raises(ValueError, match="more than 2 formats"):
        secret_scan.learn_formats(docs, pins, SamplingConfig(max_formats=2))


def test_learns_format_from_known_credentials_without_corpus_assignments(spark):
    keys = [make_fake_key(seed, "VND-", "ABCDEFGH234567", 20) for seed in range(101)]
    records = [
        *(("vendor", key) for key in keys[1:]),
        ("vendor", None),
        (None, "x"),
        ("vendor", ""),
    ]
    credentials = spark.createDataFrame(records, "kind string, token string")
    assert secrets_by_text(spark, [f"use {keys[0]}."]) == [[]]
    assert secrets_by_text(spark, [f"use {keys[0]}."], credentials) == [
        [("format", keys[0])]
    ]


def test_redacts_secret_at_end_of_long_text_and_preserves_other_content(spark):
    prefix = prose(1, 250_000)
    docs = documents(
        spark,
        [
            (1, f'{prefix} token = "{make_fake_key(1, "", HEX, 5000)}" end'),
            *EDGE_CASE_ROWS,
        ],
    )
    expected = documents(
        spark, [(1, f'{prefix} token = "[REDACTED]" end'), *EDGE_CASE_ROWS]
    )
    assert rows(
        secret_scan.redact_secrets(docs, secret_scan.learn_formats(docs))
    ) == rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert secrets_by_text(spark, []) == []
