"""Edge-case tests for the column expression helpers."""

import math

import pytest
from pyspark.sql.functions import col, expr, lit

from fitwright.functions.columns import double, flag, text_sql
from fitwright.functions.numbers import (
    clean_amount,
    finite,
    parse_integer,
    parse_number,
    round_to_class,
)
from fitwright.functions.text import (
    format_mean_sd,
    level_code,
    split_tokens,
    without_placeholders,
)
from fitwright.functions.vectors import argmax, class_of
from fitwright.sources.tables import small_table

INVALID_NUMBERS = [
    "",
    " ",
    "-",
    ".",
    "8,4",
    "1598 ccm",
    "1d",
    "0x10",
    "NaN",
    "Infinity",
    "1e999",
    "1\n",
    "٣",
    None,
]

CASES = {
    "finite": (
        finite,
        "double",
        [(-1.5, -1.5), (math.nan, None), (math.inf, None), (-math.inf, None)],
    ),
    "parse_number": (
        parse_number,
        "string",
        [
            (" 8.4 ", 8.4),
            ("+.5", 0.5),
            ("7.", 7),
            ("-2E-1", -0.2),
            *((text, None) for text in INVALID_NUMBERS),
        ],
    ),
    "parse_integer": (
        parse_integer,
        "string",
        [("-7", -7), ("2147483648", None), ("1.0", None), ("NA", None)],
    ),
    "clean_amount": (
        clean_amount,
        "string",
        [
            ("$1,250.00 ", 1250),
            ("-$45", 45),
            ("ca. $80.00", None),
            ("on request", None),
        ],
    ),
    "round_to_class": (
        round_to_class,
        "double",
        [(0.5, 1), (0.49, 0), (-0.5, 0), (-0.51, -1)],
    ),
    "split_tokens": (
        split_tokens,
        "string",
        [
            ("a,,b,", ["a", "", "b"]),
            ("a,,", ["a", ""]),
            (",", [""]),
            ("", []),
            (None, []),
        ],
    ),
    "without_placeholders": (
        without_placeholders,
        "string",
        [("tbd", None), ("TBD", "TBD"), ("  ", "  ")],
    ),
    "level_code": (
        lambda text: level_code(text, ["b", "a"]),
        "string",
        [("a", 2), ("A", None), (None, None)],
    ),
    "argmax": (argmax, "array<double>", [([0, 3, 3], 1), ([-1], 0), ([], None)]),
    "class_of": (class_of, "array<double>", [([0.5], 1), ([0.2], 0), ([0.9, 0.1], 0)]),
    "flag": (
        lambda x: flag(col(x) > 0, "yes", "no"),
        "int",
        [(1, "yes"), (0, "no"), (None, None)],
    ),
    "format_mean_sd": (
        lambda x: format_mean_sd(col(x), lit(0.4)),
        "double",
        [
            (0.125, "0.13 (0.40)"),
            (-0.125, "-0.13 (0.40)"),
            (-0.001, "0.00 (0.40)"),
            (None, None),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    func, data_type, cases = CASES[name]
    df = small_table(spark, [[value] for value, _ in cases], f"x {data_type}")
    assert [row[0] for row in df.select(func("x")).collect()] == [
        expected for _, expected in cases
    ]


def test_sql_literals_round_trip_exactly(spark):
    text = 'it\'s \\ "ž" ${x}'
    numbers = [0.1 + 0.2, -5e-324, math.inf, None]
    assert list(
        spark.range(1).select(expr(text_sql(text)), *map(double, numbers)).first()
    ) == [text, *numbers]
