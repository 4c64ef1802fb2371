"""Tests for strict JSON parsing against Python's parser. The corrupted inputs are synthetic."""

import json
import random
from collections import Counter

import pytest

from orgpulse.functions.json_objects import explode_json_keys, with_json_values
from tests.support.compare import collect_by_key, collect_rows
from tests.support.rows import create_df

JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
JSON_TYPE_NAMES |= {dict: "object", list: "array"}
VALID_JSON_TEXTS = [
    '{"a":"7","b":7,"A":true,"":null}',
    '{"a":1,"b":{"a":"inner","a":[]},"a":"last"}',
    r'{"a":"\"{","b":-0.5,"c":["\\",false]}',
    '{"a":"first","a":null,"b":"true"}',
    ' { "b" : 12 , "unreadable" : "é🔍" } ',
    "{}",
]


def corrupt_text(rng, text):
    position = rng.randrange(len(text) + 1)
    token = rng.choice(["", *"{}[]\",:\\' \t0s", "NaN", "{}", "//"])
    return text[:position] + token + text[position + rng.choice([0, 0, 1, len(text)]) :]


RNG = random.Random(9)
TEXTS = [None, *VALID_JSON_TEXTS, json.dumps({"a": 'x\\"' * 30_000})]
TEXTS += [corrupt_text(RNG, RNG.choice(VALID_JSON_TEXTS)) for _ in range(4000)]


def strict_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def texts(spark):
    return create_df(spark, "id int, text string", enumerate(TEXTS))


def test_explode_json_keys_returns_keys_and_types(texts):
    expected = Counter()
    for row_id, parsed in enumerate(map(strict_object, TEXTS)):
        members = [
            (key, JSON_TYPE_NAMES[type(value)]) for key, value in (parsed or {}).items()
        ]
        expected.update(
            (row_id, parsed is not None, *member)
            for member in members or [(None, None)]
        )

    exploded_df = explode_json_keys(texts, "text")

    assert (
        Counter(collect_rows(exploded_df, "id", "is_object", "json_key", "json_type"))
        == expected
    )
    assert len(collect_by_key(exploded_df.filter("is_first"), "id", "is_first")) == len(
        TEXTS
    )


def test_with_json_values_extracts_only_requested_types(texts):
    def get_typed_value(parsed, key, json_type):
        member = (parsed or {}).get(key)
        return member if JSON_TYPE_NAMES[type(member)] == json_type else None

    actual = collect_by_key(
        with_json_values(texts, "text", a="string", b="number"), "id", "a", "b"
    )

    assert {row_id: (a, b and float(b)) for row_id, (a, b) in actual.items()} == {
        row_id: (
            get_typed_value(parsed, "a", "string"),
            get_typed_value(parsed, "b", "number"),
        )
        for row_id, parsed in enumerate(map(strict_object, TEXTS))
    }
