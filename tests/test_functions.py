from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from barsmith.functions.numbers import is_finite, lenient_double
from barsmith.functions.symbols import qualify_symbol
from barsmith.functions.text import strip_highlight, substrings
from barsmith.functions.times import epoch_to_timestamp, hour_start, moment
from barsmith.functions.variants import json_type, number_at, parse_strict, string_at
from barsmith.intervals import Interval
from tests.support import parse_ts


def apply(spark, column_fn, values, data_type="string"):
    df = spark.range(1).select(
        explode(lit(values).cast(f"array<{data_type}>")).alias("value")
    )
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


@pytest.mark.parametrize(
    ("arguments", "name"),
    [
        (("XUS:ABC", "XIN", 2), "XUS:ABC"),
        (("abc", "XIN"), "XIN:abc"),
        ((" ABC", ""), ": ABC"),
        (("ABC", "XIN", 1), "XIN:ABC1!"),
        (("ABC", "XIN", 0), "XIN:ABC0!"),
        (("ABC", "XIN", -12), "XIN:ABC-12!"),
    ],
)
def test_qualify_symbol(spark, arguments, name):
    qualified = qualify_symbol(*arguments)
    assert tuple(
        spark.range(1).select(qualified, qualify_symbol(qualified, "XEU", 3)).first()
    ) == (name, name)


@pytest.mark.parametrize("contract", ["1", 1.0, True])
def test_qualify_symbol_rejects_non_integer_contract(spark, contract):
    with pytest.raises(ValueError, match="integer"):
        qualify_symbol("ABC", "XIN", contract)


def test_strip_highlight_removes_closing_tags_first_and_preserves_other_markup(spark):
    texts = ["<em>AB</em>C", "<e</em>m>x", "</e<em>m>x", "<EM>a</EM><b>", None]
    assert apply(spark, strip_highlight, texts) == [
        "ABC",
        "x",
        "</em>x",
        "<EM>a</EM><b>",
        None,
    ]


def test_lenient_double(spark):
    unparseable = [None, "", "null", '"1.5"', "n/a", "1d", "2f", "0x1p3", "1,5"]
    assert apply(spark, lenient_double, unparseable) == [0.0] * len(unparseable)
    assert apply(spark, lambda text: lenient_double(text, None), ["x"]) == [None]
    *numbers, nan = apply(spark, lenient_double, ["1.5", " -2 ", "5.176e+02", "NaN"])
    assert numbers == [1.5, -2.0, 517.6] and math.isnan(nan)


def test_is_finite_is_never_null(spark):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert (
        apply(spark, lambda _: is_finite("value"), values, "double")
        == [True] * 2 + [False] * 4
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(-6e10, 2.5e11), min_size=30, max_size=30))
def test_epoch_to_timestamp_matches_python_datetime(spark, seconds):
    expected = [
        dt.datetime.fromtimestamp(value, dt.UTC).replace(tzinfo=None)
        for value in seconds
    ]
    assert apply(spark, epoch_to_timestamp, seconds, "double") == expected


def test_epoch_to_timestamp_returns_null_for_invalid_input(spark):
    values = [None, math.nan, math.inf, -math.inf, 1e300, 253402300800.0]
    assert apply(spark, epoch_to_timestamp, values, "double") == [None] * len(values)


def test_epoch_to_timestamp_converts_to_given_time_zone(spark):
    local_times = apply(
        spark, lambda value: epoch_to_timestamp(value, "Asia/Kolkata"), [60.5], "double"
    )
    assert local_times == [parse_ts("1970-01-01 05:31:00.5")]


def test_timestamps_ignore_dst_gap_in_session_time_zone(spark):
    row = spark.range(1).select(
        hour_start(moment("2024-03-10 02:45")), moment("2024-03-10T03:00+01:00")
    )
    assert tuple(row.first()) == (parse_ts("2024-03-10 02:00"),) * 2


def test_substrings_count_code_points(spark):
    assert apply(spark, lambda text: substrings(text, 2), ["a😀\nb", "a"]) == [
        ["a😀", "😀\n", "\nb"],
        [],
    ]


def test_parse_strict_requires_single_valid_json_value(spark):
    valid = [" [1] \n", "{}", '"a"', "1.5", "1e3", "7", "true", "null"]
    types = [
        "array",
        "object",
        "string",
        "number",
        "number",
        "number",
        "boolean",
        "null",
    ]
    assert apply(spark, lambda text: json_type(parse_strict(text)), valid) == types
    invalid = [
        None,
        "",
        "[1",
        "[1] x",
        "[1][2]",
        "[1]]",
        "[1],2",
        "[1,]",
        "['a']",
        "[01]",
        "[NaN]",
    ]
    assert apply(spark, lambda text: parse_strict(text).isNull(), invalid) == [
        True
    ] * len(invalid)


def test_json_field_extraction_does_not_coerce_types(spark):
    texts = [json.dumps({"a": value}) for value in ("7", 7, True, None, [7])] + [
        '{"A":"7"}',
        '{"a":1,"a":"2"}',
    ]
    assert apply(spark, lambda t: string_at(parse_strict(t), "$.a"), texts) == [
        "7",
        *[None] * 5,
        "2",
    ]
    assert apply(spark, lambda t: number_at(parse_strict(t), "$.a"), texts) == [
        None,
        7.0,
        *[None] * 5,
    ]


def test_intervals():
    assert [interval.minutes for interval in Interval][:10] == [
        1,
        3,
        5,
        15,
        30,
        45,
        60,
        120,
        180,
        240,
    ]
    assert Interval("1M") is Interval.monthly
    with pytest.raises(ValueError, match="unknown interval '1m'"):
        Interval("1m")
