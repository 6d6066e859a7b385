"""Compare column expressions with Python's string handling on exhaustive short strings of edge-case characters."""

import csv
import json
import random
import re
import sys
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import utc
from trialweave.functions import (
    citations,
    delimited,
    encoding,
    json_walk,
    markup,
    measurements,
    periods,
    text,
)


def all_strings(alphabet, max_length):
    return [
        "".join(parts)
        for length in range(max_length + 1)
        for parts in product(alphabet, repeat=length)
    ]


@pytest.fixture
def evaluate(spark):
    def run(expression, values):
        df = spark.createDataFrame(
            pa.table({"place": range(len(values)), "value": values})
        )
        results = df.select(
            "place", expression(F.col("value")).alias("result")
        ).toArrow()
        return results.sort_by("place")["result"].to_pylist()

    return run


def test_strip_matches_python_strip(evaluate):
    characters = [chr(code) for code in range(0x3100)] + [
        "\N{ZERO WIDTH NO-BREAK SPACE}"
    ]
    values = [f"{c}{c}a{c}{c}b{c}{c}" for c in characters] + all_strings(" a\n", 4)
    assert evaluate(text.strip, values) == [value.strip() for value in values]


def test_list_splitters_match_python(evaluate):
    def drop_trailing_empty(tokens):
        while tokens and not tokens[-1]:
            tokens.pop()
        return tokens

    values = all_strings("a, \xa0", 6)
    assert evaluate(text.split_commas, values) == [
        re.split(r",\s*", value) for value in values
    ]
    assert evaluate(text.parse_list, values) == [
        re.findall(r"[^,\s][^,]*", value.rstrip()) for value in values
    ]
    assert evaluate(lambda col: text.split_positional(col, ", "), values) == [
        drop_trailing_empty(value.split(", ")) for value in values
    ]
    assert evaluate(citations.citation_tokens, values) == [
        drop_trailing_empty(re.split(", ?", value)) for value in values
    ]


def test_combination_key_uses_unicode_lowercasing(evaluate):
    assert evaluate(text.combination_key, ["ΟΔΟΣ / İ", "b//A"]) == [
        f"{'İ'.lower()}/οδος",
        "/a/b",
    ]


def test_only_leading_plain_anchor_is_parsed_as_link(evaluate):
    values = [
        '<a href="u">c</a> tail',
        '<a href=""></a>',
        ' <a href="u">c</a>',
        '<a href="u" x="y">c</a>',
        None,
    ]
    assert evaluate(markup.anchor_text, values) == ["c", "", *values[2:]]
    assert evaluate(markup.anchor_url, values) == ["u", "", None, None, None]


def test_csv_fields_match_strict_parser(evaluate):
    values = all_strings('a,"', 7)[1:] + ['"' + 'x""' * 50_000 + '",y']
    valid_lines = [
        value
        for value, ok in zip(values, evaluate(delimited.is_csv_record, values))
        if ok
    ]
    assert {'"a""",', '"",a', values[-1]} <= set(valid_lines) and not {
        'a"a',
        '"a"a',
        '"a',
    } & set(valid_lines)
    expected = list(csv.reader(valid_lines, strict=True))
    fields = evaluate(
        lambda line: delimited.split_quoted_fields(line, ","), valid_lines
    )
    assert fields == expected
    has_second_field = evaluate(
        lambda line: delimited.has_csv_field(line, 2), valid_lines
    )
    assert has_second_field == [any(record[1:2]) for record in expected]


def test_legacy_decoding_matches_python_for_every_byte(evaluate):
    def decode(content):
        byte_text = encoding.to_byte_text(content)
        return encoding.decode_legacy(
            byte_text, encoding.legacy_encoding(encoding.needs_latin1(byte_text))
        )

    values = [bytes([byte, 0x96]) for byte in range(256)]
    codecs = [
        "cp1252" if len(value.decode("cp1252", "ignore")) == 2 else "latin1"
        for value in values
    ]
    assert evaluate(decode, values) == [
        value.decode(codec) for value, codec in zip(values, codecs)
    ]


def test_utf8_prefix_length_matches_python_error_offset(evaluate):
    def get_valid_prefix_length(value):
        try:
            value.decode()
        except UnicodeDecodeError as error:
            return error.start
        return len(value)

    boundary_bytes = b"A\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xed\xf0\xf4\xf5"
    values = [bytes(parts) for parts in product(boundary_bytes, repeat=4)]
    lengths = evaluate(
        lambda content: encoding.utf8_prefix_length(encoding.to_byte_text(content)),
        values,
    )
    assert lengths == [get_valid_prefix_length(value) for value in values]


def test_extra_values_default_to_first_measurement_type(evaluate):
    def render_measurements(cells):
        pairs = measurements.measurement_pairs(cells[0], cells[1])
        return F.transform(
            pairs,
            lambda pair: measurements.measurement_html(
                pair["measure"], pair["affinity"]
            ),
        )

    assert evaluate(
        render_measurements,
        [["IC50, Ki", "1, 2, >3"], ["KD, Ki", "1,000"], ["Ki", None], [None, "4"]],
    ) == [
        ["IC<sub>50</sub> = 1", "K<sub>i</sub> = 2", "IC<sub>50</sub> = >3"],
        ["K<sub>D</sub> = 1,000"],
        [],
        [" = 4"],
    ]


def test_citation_labels_fall_back_to_numbers_after_z(evaluate):
    labels = evaluate(
        lambda index: citations.citation_label(F.lit("x"), index.cast("int"), "alpha"),
        [0, 25, 26],
    )
    assert labels == ["[a]", "[z]", "[27]"]


def test_utc_month_truncates_timestamps_before_and_after_epoch(evaluate):
    months = evaluate(
        periods.utc_month,
        [utc("2020-04-30 23:59:59.999999"), utc("1969-12-31 23:59:59.5")],
    )
    assert [month.isoformat() for month in months] == ["2020-04-01", "1969-12-01"]


def test_json_validation_is_strict(evaluate):
    valid = [
        "{}",
        ' [1, {"a": null}]\n',
        f"[{'9' * (sys.get_int_max_str_digits() + 1)}]",
        "[1e999]",
    ]
    invalid = [
        None,
        "",
        "1",
        '"a"',
        "null",
        "[NaN]",
        "[-Infinity]",
        "[1,]",
        "{'a': 1}",
        "{} {}",
        '["\t"]',
        "[01]",
    ]
    assert evaluate(json_walk.is_json_document, valid + invalid) == [True] * 4 + [
        False
    ] * len(invalid)


def test_find_objects_returns_document_order_at_any_depth(evaluate):
    mixed_doc = (
        '{"z": {"k": "1"}, "a~/": [{"k": {"k": "2"}}, [{"k": "\\ud800"}]], "k": 5}'
    )
    deep_doc = "[" * 3000 + '{"k": true}' + "]" * 3000
    mixed_result, deep_result = evaluate(
        lambda doc: json_walk.find_objects(doc, ["k"]), [mixed_doc, deep_doc]
    )
    assert [
        (obj["pointer"], *obj["types"], *obj["texts"])
        for obj in mixed_result["objects"]
    ] == [
        ("", "number", None),
        ("/z", "string", "1"),
        ("/a~0~1/0", "object", None),
        ("/a~0~1/0/k", "string", "2"),
        ("/a~0~1/1/0", "string", "\N{REPLACEMENT CHARACTER}"),
    ]
    assert (
        mixed_result["depth"],
        deep_result["depth"],
        len(deep_result["objects"]),
    ) == (4, 3001, 1)


def test_find_texts_matches_find_objects(evaluate):
    rng = random.Random(8)

    def generate_value(depth):
        kind = rng.randrange(4 if depth else 2)
        if kind < 2:
            return rng.choice([f"text {rng.random()}", "", 1, None])
        members = {
            key: generate_value(depth - 1)
            for key in rng.sample("kmxy", rng.randrange(4))
        }
        return members if kind == 2 else list(members.values())

    documents = [
        None,
        '[{"k": "cut off"}, ',
        *(json.dumps(generate_value(5)) for _ in range(2000)),
    ]
    expected = evaluate(
        lambda doc: json_walk.find_objects(doc, "km")["objects"]["texts"], documents
    )
    assert evaluate(lambda doc: json_walk.find_texts(doc, "km"), documents) == expected
    assert sum(len(texts or ()) > 2 for texts in expected) > 50


def test_parses_json_nested_20000_levels_deep(evaluate):
    def nest(body):
        return '[{"a":' * 10_000 + body + "}]" * 10_000

    good = nest('{"k": "]\\" [0", "m": [[], 1]}')
    # Synthetic malformed documents.
    bad = [
        good[:-1],
        good + "]",
        good + "[]",
        good[:-1] + "}",
        nest("[1,]"),
        nest('"open'),
        nest("[] []"),
        nest("NaN"),
    ]
    assert evaluate(json_walk.is_json_document, [good, *bad]) == [True] + [False] * len(
        bad
    )
    assert evaluate(lambda doc: json_walk.find_texts(doc, "k"), [good, bad[0]]) == [
        [[']" [0']],
        None,
    ]
    (result,) = evaluate(lambda doc: json_walk.find_objects(doc, "km"), [good])
    expected_object = {
        "pointer": "/0/a" * 10_000,
        "types": ["string", "array"],
        "texts": [']" [0', None],
    }
    assert result == {"depth": 20_003, "objects": [expected_object]}
