"""Compare JSON parsing with Python's parser on generated inputs, many deliberately malformed."""

from __future__ import annotations

import json

import pyarrow as pa
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from barsmith.operators.responses import parse_messages
from barsmith.operators.search_replies import HIT_FIELDS, decode_search_results
from tests.support import collect_tuples

JSON_KEYS = st.sampled_from(["symbol", "Symbol", "type", "m", "p", "", "a.b", "é😀"])
JSON_SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(10**30), 10**30),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text('ab"\\\n\x00\x7f é😀]}', max_size=4),
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(JSON_KEYS, inner),
    max_leaves=4,
)
JSON_OBJECTS = st.dictionaries(JSON_KEYS, JSON_VALUES, max_size=4)
FEW_LARGE_EXAMPLES = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


@st.composite
def texts(draw, values):
    """Generate a valid JSON string followed by copies mutated by truncation or insertion."""
    text = json.dumps(
        draw(values), ensure_ascii=False, indent=draw(st.sampled_from([None, 1]))
    )
    offset = draw(st.integers(0, len(text)))
    tokens = [*",]}[\"'0 \t-.e/\ufeff\x0c", "NaN", ',"type":"twice"', "/**/"]
    mutations = (
        text[:pos] + token + text[pos:]
        for token in tokens
        for pos in (offset, len(text))
    )
    return [text, text[:offset], *mutations]


def json_text_batches(values):
    return st.lists(texts(values), min_size=25, max_size=25).map(
        lambda lists: sum(lists, [])
    )


def try_parse_json(text, **options):
    try:
        return json.loads(text, **options)
    except ValueError:
        return None


def same_json(actual, expected) -> bool:
    if isinstance(expected, dict):
        return same_json(
            sorted(map(list, actual.items())), sorted(map(list, expected.items()))
        )
    if isinstance(expected, list):
        return len(actual) == len(expected) and all(map(same_json, actual, expected))
    if isinstance(expected, float):
        # A float may be serialized as an integer literal, or as "Infinity" if it overflows.
        return float(actual) == expected
    return type(actual) is type(expected) and actual == expected


def get_typed_field(value, key, expected_type):
    field = value.get(key) if isinstance(value, dict) else None
    return field if isinstance(field, expected_type) else None


@FEW_LARGE_EXAMPLES
@given(json_text_batches(st.lists(JSON_OBJECTS | JSON_VALUES, max_size=3)))
def test_decode_search_results_matches_python_json(spark, bodies):
    expected = [
        (search_id, pos, *(get_typed_field(hit, name, str) for name in HIT_FIELDS), hit)
        for search_id, body in enumerate(bodies)
        # parse_constant=int raises on NaN, rejecting it as strict JSON does.
        if isinstance(hits := try_parse_json(body, parse_constant=int), list)
        for pos, hit in enumerate(hits)
    ]
    responses = spark.createDataFrame(
        pa.table({"search_id": range(len(bodies)), "body": bodies})
    )
    actual = collect_tuples(
        decode_search_results(responses.selectExpr("*", "NULL AS searched_at"))
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    for (*_, hit_json), (*_, hit) in zip(actual, expected, strict=True):
        assert same_json(json.loads(hit_json), hit)


@FEW_LARGE_EXAMPLES
@given(json_text_batches(JSON_OBJECTS))
def test_parse_messages_matches_python_json(spark, bodies):
    expected = []
    for request_id, body in enumerate(bodies):
        params = get_typed_field(try_parse_json(body), "p", list)
        param_count = None if params is None else len(params)
        expected.append(
            (
                request_id,
                True,
                get_typed_field(try_parse_json(body), "m", str),
                param_count,
            )
        )
    payloads = [f"~m~{len(body)}~m~{body}" for body in bodies]
    messages = spark.createDataFrame(
        pa.table({"request_id": range(len(bodies)), "payload": payloads})
    )
    frames = parse_messages(messages.selectExpr("*", "0 AS msg_seq"))
    assert (
        collect_tuples(frames, "request_id", "length_ok", "method", "param_count")
        == expected
    )
