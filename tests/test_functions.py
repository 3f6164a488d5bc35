from __future__ import annotations

import math
import random
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from adloom.functions import arrays, dates, scores, signature, text, tokens


@pytest.fixture
def apply(spark):
    """Return a helper that loads values into column ``x`` and evaluates an expression on them, preserving order."""

    def evaluate(expression, values):
        table = pa.table({"i": range(len(values)), "x": values})
        df = spark.createDataFrame(
            table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        ).repartition(2)
        return [
            row[1]
            for row in df.select("i", expression(F.col("x"))).orderBy("i").collect()
        ]

    return evaluate


def test_fills_only_null_and_empty_strings(apply):
    assert apply(text.filled, [None, "", " ", "_", "A"]) == ["_", "_", " ", "_", "A"]


def test_parse_price_accepts_only_numeric_strings(apply):
    valid_cases = {
        "1.5": 1.5,
        " 1 ": 1,
        "+1e3": 1000,
        ".5": 0.5,
        "5.": 5,
        "INF": math.inf,
        "-Infinity ": -math.inf,
    }
    invalid_inputs = [
        None,
        "",
        "x",
        "1.0f",
        "2d",
        "1,5",
        "0x10",
        "1_000",
        "1\n",
        "\t1",
        "1 2",
        "e5",
        ".",
        "١",
    ]
    assert apply(text.parse_price, [*valid_cases, *invalid_inputs]) == [
        *valid_cases.values(),
        *[-1] * len(invalid_inputs),
    ]
    assert all(map(math.isnan, apply(text.parse_price, ["nan", " -NaN "])))
    assert apply(text.parse_decimal, ["nan", "inf", "1e1"]) == [None, None, 10]


def test_escaped_text_has_no_separators_and_round_trips(apply):
    rng = random.Random(1)
    values = [
        None,
        "",
        r"\N",
        *("".join(rng.choices("\\\t\n\rtnrN😀", k=6)) for _ in range(300)),
    ]
    assert not any(apply(lambda x: text.breaks_line(text.escape(x)), values))
    assert apply(lambda x: text.unescape(text.escape(x)), values) == values


def test_pad_array_and_padding_mask(apply):
    inputs = [None, [], ["a", "_"], ["a", "b", "c"]]
    padded = [["_", "_", "_"], ["_", "_", "_"], ["a", "_", "_"], ["a", "b", "c"]]
    assert apply(lambda x: arrays.pad_array(x, 3), inputs) == padded
    assert apply(arrays.padding_mask, padded[2:]) == [[1, 0, 0], [1, 1, 1]]


def test_count_fields_includes_empty_fields(apply):
    assert apply(tokens.count_fields, [None, "", "a\x02", "\x02é\x02"]) == [
        None,
        1,
        2,
        3,
    ]


def test_date_functions_ignore_session_time_zone(apply):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 7)
    assert apply(dates.epoch_micros, [dst_gap_timestamp]) == [1710037800000007]
    assert apply(
        lambda x: dates.calendar_features(x)["day_h"], [dst_gap_timestamp]
    ) == [2]
    expected_dates = [None, None, None, date(1970, 1, 1), date(1970, 1, 2)]
    assert apply(dates.epoch_date, [None, -1, 0, 86399, 86400]) == expected_dates


def test_log_loss_is_finite_at_extreme_probabilities(apply):
    losses = apply(lambda x: scores.log_loss(F.lit(1), x), [0.0, 1e-30, 0.5, 1.0])
    assert losses == pytest.approx([15, 15, math.log(2), math.exp(-15)], rel=1e-6)
    assert apply(scores.band, [0.0, 1e-9, 0.5, 1.0]) == [1, 1, 2034, 4067]


def _compute_reference_signatures(value: str) -> tuple[int, int]:
    """Compute the expected ``sign64`` and ``sign48`` values using arbitrary-precision integers."""
    code_points = [ord(char) for char in value]
    if len(code_points) <= 8:
        high, low = (
            sum(code * 256**i for i, code in enumerate(part))
            for part in (code_points[:4], code_points[4:])
        )
    else:
        high, low = (
            sum(
                code * (seed * 256 ** (i % 256) % prime)
                for i, code in enumerate(code_points)
            )
            % 2**32
            for seed, prime in ((256, 16777213), (15824477, 16777199))
        )
    combined = high * 2**32 + low
    swapped = combined % 2**32 * 2**32 + combined // 2**32
    top_bits = swapped >> 48 & 0xFFFF
    return (
        (combined + 2**63) % 2**64 - 2**63,
        swapped % 2**48
        ^ top_bits
        ^ top_bits << 8
        ^ top_bits << 16
        ^ top_bits << 24
        ^ top_bits << 32,
    )


def test_signatures_match_arbitrary_precision_reference(apply):
    rng = random.Random(2)
    lengths = [*range(11), 255, 256, 257, 700]
    alphabets = ["ab1 \x00\n", "aéÿ广😀\U0010ffff"]
    values = [
        "".join(rng.choices(alphabet, k=n))
        for n in lengths
        for alphabet in alphabets
        for _ in range(8)
    ]
    actual = apply(
        lambda _: F.array(signature.sign64("x"), signature.sign48("x")), values
    )
    assert [tuple(pair) for pair in actual] == [
        _compute_reference_signatures(value) for value in values
    ]


def test_signatures_are_callable_from_sql(spark):
    signature.register_sql_functions(spark)
    fields = ["7", "", "a longer value"]
    expected = " ".join(
        str(k * 2**48 + _compute_reference_signatures(field)[1])
        for k, field in enumerate(fields)
    )
    query = "SELECT feature_sign(:packed), feature_sign(NULL), sign64('abcde'), sign48('abcde')"
    assert tuple(spark.sql(query, {"packed": "\x02".join(fields)}).first()) == (
        expected,
        None,
        *_compute_reference_signatures("abcde"),
    )


def test_plain_decimal_uses_shortest_round_trip_representation(apply):
    random_floats = (
        np.random.default_rng(1)
        .integers(0, 2**32, 3000, dtype=np.uint32)
        .view(np.float32)
    )
    numbers = [
        *random_floats[np.isfinite(random_floats)].tolist(),
        0.0,
        -0.0,
        -1.0,
        100.0,
        1e7,
        math.nan,
        math.inf,
        -math.inf,
    ]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    *formatted, null_result = apply(text.plain_decimal, [*numbers, None])
    assert [(repr(float(value)), len(value)) for value in formatted] == [
        (repr(float(value)), len(value)) for value in expected
    ]
    assert formatted[-8:] == expected[-8:] and null_result is None
