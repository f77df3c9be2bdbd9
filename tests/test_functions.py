"""Tests for column functions against hand-computed values. Malformed inputs are synthetic."""

import random
import re
from datetime import date, datetime
from decimal import Decimal
from math import inf, isfinite, nan

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from weftworks.functions import dates, numbers, text
from weftworks.plans.forecast.series import unit_kind
from weftworks.plans.looms.snapshots import site, snapshot_date
from weftworks.plans.sales.lines import size_length

TEXT_CASES = {
    text.strip: {"  a  b\t\n": "a  b", "　": "", None: None},
    text.fold: {" Wool \tYARN ": "wool yarn", "ЁЖ É": "ёж é", "  ": None},
    text.is_padded: {"a ": True, "\na": True, "a b": False, " ": False, "": False},
    text.clean_label: {
        "LUNA GREY_K": "LUNA",
        "LUNA._M": "LUNA",
        "LUNA_K.": "LUNA_K",
        "LUNA.._K": "LUNA.",
        "LUNA_M_K": "LUNA_M",
        "BLUEBELL": "BLUEBELL",
        "A_BLUE": "A_BLUE",
        "ЖBLUE": "ЖBLUE",
        "A BEJ B": "A  B",
        "GREEN": "",
    },
    text.code_letters: {"AB12-c034": "ABc", "Ж7": ""},
    text.code_numbers: {"AB12-c034": "12_034", "AB": ""},
    numbers.plain_number: {
        **{"1.5": 1.5, " -2e3 ": -2000.0, "+.5": 0.5, "7.": 7.0},
        **dict.fromkeys(
            ["1,5", "nan", "Infinity", "12d", "0x10", "1e999", "٣", ".", "", None]
        ),
    },
    numbers.local_number: {"1 234,5": 1234.5, "- 1 000": -1000.0, "1.000,5": None},
    numbers.whole_number: {" +007 ": 7, "1.0": None, "9223372036854775808": None},
    numbers.money: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "2e2": Decimal("200.00"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
        "1e-999999999": Decimal("0.00"),
        "1e999999999": None,
    },
    dates.iso_time: {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2024-09-08 00:30:00": datetime(2024, 9, 8, 0, 30),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-9", "2024-02-09 10:00", "0000-01-01", "2024"]
        ),
    },
    dates.day_first_time: {
        "1/2/2021": datetime(2021, 2, 1),
        "01.02.2021 5:06 ": datetime(2021, 2, 1, 5, 6),
        "8.9.2024 00:30:15": datetime(2024, 9, 8, 0, 30, 15),
        **dict.fromkeys(
            ["1/2.2021", "1/13/2021", "1/2/21", "1/2/2021 24:00", "2021-02-01", ""]
        ),
    },
    size_length: {
        **{"200X300": 300.0, "X300": 300.0, "67X132.5": 132.5},
        **dict.fromkeys(["200x300", "200Х300", "200X", "200X300X2", "300"]),
    },
    unit_kind: {"400X1000": "piece", "100X1001": "roll"},
    site: {"a/b/c.xlsx": "a", "c.xlsx": "c.xlsx"},
    snapshot_date: {
        "s/LoomAllocation202505230900_.xlsx": date(2025, 5, 23),
        "LoomAllocation20250101/LoomAllocation20250102": date(2025, 1, 2),
        "LoomAllocation20250101/LoomAllocation_draft.xlsx": None,
        "s/LoomAllocation20250532.xlsx": None,
        "2025-05-23": None,
    },
}


def evaluate(spark, function, inputs, *dtypes):
    schema = ", ".join(f"v{i} {dtype}" for i, dtype in enumerate(dtypes))
    df = create_df(
        spark, schema, [item if len(dtypes) > 1 else (item,) for item in inputs]
    )
    return [
        value for (value,) in df.select(function(*map(F.col, df.columns))).collect()
    ]


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_functions_return_expected_values(spark, function):
    cases = TEXT_CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases, "string"))) == cases


@pytest.mark.parametrize("read", [numbers.plain_number, numbers.local_number])
def test_number_parsers_match_regex_reference_on_random_strings(spark, read):
    whitespace = " \t\N{NO-BREAK SPACE}\N{THIN SPACE}"

    def reference_parse(raw):
        if read is numbers.local_number:
            raw = re.sub(f"[{whitespace}]", "", raw).replace(",", ".")
        match = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?", raw.strip(whitespace)
        )
        return float(match[0]) if match and isfinite(float(match[0])) else None

    rng = random.Random(9)
    characters = f"00112399..--+,edfxp\0\x1c{whitespace}"
    inputs = [
        "".join(rng.choices(characters, k=rng.randint(0, 6))) for _ in range(5000)
    ]
    assert evaluate(spark, read, inputs, "string") == list(map(reference_parse, inputs))


@pytest.mark.parametrize("read", [numbers.plain_number, numbers.local_number])
def test_fast_parser_matches_default_parser(spark, read):
    rng = random.Random(3)
    characters = "0123456789" * 6 + "...,,--+e \N{NO-BREAK SPACE}\t٣"
    inputs = [
        "".join(rng.choices(characters, k=rng.randint(0, 20))) for _ in range(20_000)
    ]
    df = create_df(
        spark, "raw string", [(raw,) for raw in [*inputs, None, "-0", "-", ".", "-.5"]]
    )
    raw = F.col("raw")
    results = df.select(read(raw, numbers.get_fast_parser(df)), read(raw)).collect()
    assert [repr(fast) for fast, _ in results] == [
        repr(default) for _, default in results
    ]


def test_iso_date_matches_date_part_of_iso_time(spark):
    days = [
        "2024-02-29",
        "2023-02-29",
        "0001-01-01",
        "0000-01-01",
        "1582-10-10",
        "2024-13-01",
    ]
    times = [
        "",
        " ",
        " 00:00:00",
        " 23:59:59\t",
        " 24:00:00",
        " 10:60:00",
        " 23:59:60",
        " 10:00",
    ]
    inputs = [day + time for day in days for time in times]
    timestamps = evaluate(spark, dates.iso_time, inputs, "string")
    assert evaluate(spark, dates.iso_date, inputs, "string") == [
        ts and ts.date() for ts in timestamps
    ]


def test_strip_and_is_blank_use_same_whitespace_characters(spark):
    characters_df = create_df(
        spark, "c string", [(chr(code),) for code in range(0x3100)]
    )
    whitespace_rows = characters_df.where(text.strip(F.col("c")) == "").collect()
    assert whitespace_rows == characters_df.where(text.is_blank(F.col("c"))).collect()
    assert len(whitespace_rows) == 25


def test_non_finite_numbers_become_null(spark):
    assert evaluate(spark, numbers.finite, [1.5, nan, inf, -inf], "double") == [
        1.5,
        *[None] * 3,
    ]


def test_clip_preserves_nulls(spark):
    clipped = evaluate(
        spark, lambda col: numbers.clip(col, 2.0, 4.0), [1.0, 3.0, inf, None], "double"
    )
    assert clipped == [2.0, 3.0, 4.0, None]


def test_minmax_scale_returns_zero_for_constant_values(spark):
    cases = [(3.0, 2.0, 6.0), (2.0, 2.0, 2.0), (None, 2.0, 2.0)]
    assert evaluate(spark, numbers.minmax_scale, cases, *["double"] * 3) == [
        0.25,
        0.0,
        None,
    ]


def test_round_half_even_ignores_floating_point_error(spark):
    values = [0.125, 0.135, 0.1250000000000001, 0.1349999999999999, 0.12501]
    rounded = evaluate(
        spark, lambda col: numbers.round_half_even(col, 2), values, "double"
    )
    assert rounded == [0.12, 0.14, 0.12, 0.14, 0.13]


def test_decimal_division_avoids_double_rounding(spark):
    cases = [
        ("5", "2"),
        ("7", "2"),
        ("-5", "2"),
        ("5.000000000001", "2"),
        ("1", "-3"),
        ("1", "0"),
    ]
    pairs = [tuple(map(Decimal, case)) for case in cases]
    quotients = evaluate(
        spark, numbers.divide_half_even, pairs, "decimal(38,12)", "decimal(32,12)"
    )
    assert quotients == [2.0, 4.0, -2.0, 3.0, 0.0, None]


def test_converts_excel_serial_dates(spark):
    assert evaluate(
        spark, dates.serial_time, [45797.47916667, 0.0, -1.5, 1e300], "double"
    ) == [
        datetime(2025, 5, 20, 11, 30),
        datetime(1899, 12, 30),
        datetime(1899, 12, 28, 12),
        None,
    ]


def test_durations_ignore_daylight_saving_and_round_down(spark):
    previous_noon = datetime(2024, 9, 7, 12)
    noon = datetime(2024, 9, 8, 12)
    cases = [(previous_noon, noon), (noon, datetime(2024, 9, 8, 0, 30))]
    dtypes = ["timestamp_ntz"] * 2
    assert evaluate(spark, dates.hours_between, cases, *dtypes) == [24.0, -11.5]
    assert evaluate(spark, dates.days_between, cases, *dtypes) == [1, -1]
