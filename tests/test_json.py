"""Tests for JSON and Extended JSON parsing. The malformed documents are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import lit

from newsloom.functions import extended_json, json_text
from tests import brute_force
from tests.comparing import evaluate_column

MALFORMED_JSON = [
    None,
    "",
    " ",
    '{"a": 1',
    '{"a": 1}}',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1}, {"a": 2}',
    '{"a": 1}, {"seal": 1}]',
    '{"a": 1}]',
    '{"a": 1,}',
    "{'a': 1}",
    "{a: 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "raw\nbreak"}',
    '{"a": "\\x"}',
    '{"a": 1} // note',
    "1 2",
    "1, 2",
    "tru",
]
NON_OBJECT_JSON = [
    "1",
    "-1.5e3",
    "null",
    "true",
    '"text"',
    '""',
    "[]",
    '[{"a": 1}]',
    " [1, [2]]\n",
]


def test_is_json_accepts_only_a_single_valid_value(spark):
    valid = [*NON_OBJECT_JSON, "{}", ' {"a": [1, {"b": null}]}\t']
    assert evaluate_column(spark, valid, json_text.is_json) == [True] * len(valid)
    assert not any(evaluate_column(spark, MALFORMED_JSON, json_text.is_json))


@pytest.mark.parametrize("read", [json_text.fields, json_text.typed_fields])
def test_fields_are_null_for_malformed_or_non_object_json(spark, read):
    texts = MALFORMED_JSON + NON_OBJECT_JSON
    assert evaluate_column(spark, texts, read) == [None] * len(texts)


def test_fields_preserve_case_nulls_and_last_duplicate_key(spark):
    text = '{"a": 1, "A": "x", "n": null, "a": {"b": [true]}, "seal": "", "": "\\u00e9\\"q\\""}'
    assert dict(evaluate_column(spark, [text], json_text.fields)[0]) == {
        "A": "x",
        "n": None,
        "a": '{"b":[true]}',
        "seal": "",
        "": 'é"q"',
    }


def test_decimal_literals_are_preserved_exactly(spark):
    numbers = [
        "12345678.5",
        "0.1234567890123456789012",
        "1e400",
        "-1E+400",
        "1e-400",
        "-0.50",
    ]
    text_with_numbers = 'say "1.50", [2e3] \\' * 20_000
    objects, expected = [], []
    for number in numbers:
        for value in (
            number,
            f"[{number}]",
            f'{{"k":[7,"1.50",{number},{number}],"n":-3}}',
        ):
            objects.append(f'{{"a": 1, "n": null, "s": "1.50", "a": {value}}}')
            expected.append([("n", None), ("s", "1.50"), ("a", value)])
    objects.append(f'{{"s": {json.dumps(text_with_numbers)}, "a": 1.50}}')
    expected.append([("s", text_with_numbers), ("a", "1.50")])
    assert evaluate_column(spark, objects, json_text.fields) == expected

    bodies = [
        f'{{"articles": [{text}, {other}]}}'
        for other in ("{}", "2.5")
        for text in objects
    ]
    actual = evaluate_column(
        spark, bodies, lambda text: json_text.parse_object_array(text, "articles")
    )
    assert actual == [[fields, other] for other in ([], None) for fields in expected]


def test_malformed_numbers_are_rejected(spark):
    texts = ['{"a": 1.5, "b": 1.}', '{"a": 01.5}', '{"a": 1.5, 2.5: 1}', '{"a": 1.5e}']
    assert evaluate_column(spark, texts, json_text.fields) == [None] * len(texts)


def test_types_of_random_documents_match_the_standard_parser(spark):
    rng = random.Random(5)
    values = [
        None,
        True,
        0,
        -12,
        1.5,
        "",
        " ",
        "12",
        "true",
        "{}",
        '"',
        "\\",
        '\\"',
        "😀",
        [],
        {},
    ]
    values += [["a", {'"': None}], {"k": ["\\", 1]}]
    keys = ["a", "A", '"', "\\", " ", "a b", "é"]
    documents = [
        {key: rng.choice(values) for key in rng.sample(keys, 4)} for _ in range(200)
    ]
    texts = [
        json.dumps(document, ensure_ascii=rng.random() < 0.5) for document in documents
    ]
    type_names = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    for document, actual in zip(
        documents, evaluate_column(spark, texts, json_text.typed_fields)
    ):
        assert [key for key, _ in actual] == list(document)
        for key, value in actual:
            assert value["type"] == type_names.get(type(document[key]), "number")
            assert value["text"] == brute_force.as_text(document[key])


def test_fuzzed_documents_match_the_standard_parser(spark):
    rng = random.Random(7)
    valid_json = json.dumps(
        {"n": None, "articles": [{"a": 'x"y', "b": [True]}, {}, {"a": 12}], "z": ""}
    )
    texts = []
    for _ in range(5_000):
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            insertion = rng.choice(["", "{}", *'{}[]",:\\ 1\n\0'])
            text = (
                text[:position]
                + insertion
                + text[position + rng.choice([0, 1, 2, 9]) :]
            )
        texts.append(text)

    def to_sorted_fields(value) -> list | None:
        is_object = isinstance(value, dict)
        return (
            sorted((k, brute_force.as_text(v)) for k, v in value.items())
            if is_object
            else None
        )

    actual_fields = evaluate_column(spark, texts, json_text.fields)
    actual_arrays = evaluate_column(
        spark, texts, lambda text: json_text.parse_object_array(text, "articles")
    )
    for text, fields, entries in zip(texts, actual_fields, actual_arrays):
        document = brute_force.parse_json_object(text.encode())
        assert (fields and sorted(fields)) == to_sorted_fields(document), text
        articles = (document or {}).get("articles")
        expected = (
            list(map(to_sorted_fields, articles))
            if isinstance(articles, list)
            else None
        )
        assert (
            entries and [entry and sorted(entry) for entry in entries]
        ) == expected, text
    assert 300 < sum(fields is not None for fields in actual_fields) < 4_000


def test_parse_object_array_preserves_positions_in_mixed_arrays(spark):
    texts = [
        '{"articles": [{"a": 1}, {}]}',
        '{"articles": [7, {"a": "x", "a": "y"}, null, "{}", [{}]]}',
        '{"articles": [{"a": 1}], "articles": []}',
        '{"articles": [{"a": 1}], "articles": null}',
        '{"articles": {"a": 1}}',
        '{"articles": "[{}]"}',
        '{"articles": ""}',
        '{"articles": ["", {"a": 1}]}',
    ]
    assert evaluate_column(
        spark, texts, lambda text: json_text.parse_object_array(text, "articles")
    ) == [
        [[("a", "1")], []],
        [None, [("a", "y")], None, None, None],
        [],
        None,
        None,
        None,
        None,
        [None, [("a", "1")]],
    ]


def test_invalid_utf8_decodes_to_null(spark):
    data = ["é😀".encode(), b"\xe9", b"\xed\xa0\x80", b"\xc0\x80", b"", None]
    texts = evaluate_column(spark, data, json_text.utf8_text, "binary")
    assert texts == ["é😀", None, None, None, "", None]


def test_extended_json_values_are_normalised_by_type(spark):
    def make_date(millis) -> dict:
        return {"$date": {"$numberLong": millis}}

    cases = [
        ({"$oid": "ab12"}, ("oid", "ab12", None, None)),
        ({"$oid": 5}, ("oid", None, None, None)),
        ({"$numberInt": "1", "$oid": "first"}, ("oid", "first", None, None)),
        (make_date("-15868500000"), ("date", "1969-07-01T08:05:00", None, None)),
        (make_date("-1"), ("date", "1969-12-31T23:59:59.999000", None, None)),
        (make_date("-62135596800000"), ("date", "0001-01-01T00:00:00", None, None)),
        (make_date("9223372036854775807"), ("date", None, None, None)),
        (make_date("soon"), ("date", None, None, None)),
        ({"$date": "2025-02-01"}, ("date", None, None, None)),
        ({"$numberInt": "-7"}, ("int", None, -7.0, None)),
        ({"$numberInt": "1.5"}, ("int", None, None, None)),
        ({"$numberDouble": "1e-2"}, ("double", None, 0.01, None)),
        ({"$numberDouble": "1f"}, ("double", None, None, None)),
        ({"$numberLong": "3"}, ("other", None, None, '{"$numberLong":"3"}')),
        ([{"$oid": "x"}], ("other", None, None, '[{"$oid":"x"}]')),
        (True, ("other", None, None, "true")),
        ("12", ("string", "12", None, None)),
        (12, ("number", None, 12.0, None)),
        (None, ("null", None, None, None)),
    ]
    texts = [json.dumps({"v": value}) for value, _ in cases]
    actual = evaluate_column(
        spark,
        texts,
        lambda t: extended_json.normalise_value(json_text.typed_fields(t)["v"]),
    )
    assert [tuple(value.values()) for value in actual] == [
        expected for _, expected in cases
    ]


def test_encode_respects_keep_nulls(spark):
    def make_encoder(keep_nulls: bool):
        return lambda text: json_text.encode({"z": text, "a": lit("")}, keep_nulls)

    assert evaluate_column(spark, [None], make_encoder(True)) == ['{"z":null,"a":""}']
    assert evaluate_column(spark, [None], make_encoder(False)) == ['{"a":""}']
