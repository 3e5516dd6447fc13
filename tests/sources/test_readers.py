"""Tests for the file, line and record readers. All malformed input is synthetic."""

import math

import pytest

from fitwright.sources.csv import (
    has_multiline_fields,
    read_csv_with_schema,
    read_csv_table,
    split_csv_lines,
)
from fitwright.sources.records import Field, conform_to_schema
from fitwright.sources.tables import small_table
from fitwright.sources.vectors import VectorDimensions, read_labelled_vectors
from tests.helpers import rows


def test_csv_reader_normalizes_column_names_infers_types_and_parses_nulls(
    spark, tmp_path
):
    header = "Row ID,Place.Name,Score\r\n"
    (tmp_path / "a.csv").write_bytes(
        f'{header}1,"Žar, ""Upper""",NA\r\n2,"two\nlines",\r\n'.encode()
    )
    (tmp_path / "b.csv").write_bytes(
        f'{header}3,"",1.5\r\n4, back\\slash ,2\r\n5,NA,3\r\n'.encode()
    )
    df = read_csv_table(spark, str(tmp_path))
    assert df.dtypes == [
        ("row_id", "int"),
        ("place_name", "string"),
        ("score", "double"),
    ]
    assert rows(df) == [
        (1, 'Žar, "Upper"', None),
        (2, "two\nlines", None),
        (3, None, 1.5),
        (4, " back\\slash ", 2.0),
        (5, None, 3.0),
    ]


def test_small_file_is_split_into_partitions_unless_it_has_multiline_fields(
    spark, tmp_path, small_file_parts
):
    texts = ['Žar, "Upper"', "back\\", '"', "🏠 ", "name"] * 400
    for name, values, expect_split in (
        ("plain.csv", texts, True),
        ("broken.csv", [*texts, 'a",\n7,"b'], False),
    ):
        lines = (
            f'{row_id},"' + text.replace('"', '""') + '"\r\n'
            for row_id, text in enumerate(values)
        )
        (tmp_path / name).write_bytes(("id,name\r\n" + "".join(lines)).encode())
        df = read_csv_with_schema(spark, str(tmp_path / name), "id int, name string")
        assert rows(df) == list(enumerate(values))
        assert (
            df.selectExpr("spark_partition_id()").distinct().count() > 5
        ) == expect_split


def test_multiline_detection_requires_quote_at_field_start(spark, tmp_path):
    cases = {
        '5" disk,"a ""b"""\n"",x': False,
        '"x",' * 10**5: False,
        '5" disk,"a\nb",6" disk': True,
        '1,"a""\n"': True,
    }
    for i, (text, expected) in enumerate(cases.items()):
        (tmp_path / f"{i}.csv").write_text(text)
        assert has_multiline_fields(spark, str(tmp_path / f"{i}.csv")) == expected


def test_rejects_headers_that_collide_after_normalization(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a b,a.b\n1,2\n")
    with pytest.raises(ValueError, match="distinct"):
        read_csv_table(spark, str(tmp_path))


def test_csv_lines_are_split_only_if_well_formed(spark):
    valid = {
        '"a, ""b""",1\r': ('a, "b"', "1"),
        ",": ("", ""),
        '"",""': ("", ""),
        "x" * 10**5 + ",2": ("x" * 10**5, "2"),
    }
    invalid = ["", "\r", "a", "a,1,2", '"a,1', 'a,"1', '"' * 100_001]
    lines_df = small_table(
        spark, [[line] for line in [*valid, *invalid]], "line string"
    )
    actual = {
        line: tuple(rest)
        for line, *rest in split_csv_lines(lines_df, "line", ["name", "n"]).collect()
    }
    assert actual == {
        line: (True, *fields) for line, fields in valid.items()
    } | dict.fromkeys(invalid, (False, None, None))


def test_vector_reader_validates_dimensions_and_values(spark, tmp_path):
    invalid = ["1;2", "1;2;3;", "1;2;3;4", "1;?;3", "1;NaN;3", "1;;3", "1;-1e999;3", ""]
    (tmp_path / "samples.txt").write_text("\n".join([*invalid, " 1;2E1;-.5 "]))
    parsed_df = read_labelled_vectors(
        spark, str(tmp_path), VectorDimensions(2, 1), separator=";"
    )
    assert rows(parsed_df.where("is_valid")) == [(" 1;2E1;-.5 ", True, [1, 20], [-0.5])]
    assert rows(parsed_df.where("NOT is_valid")) == [
        (line, False, None, None) for line in sorted(invalid)
    ]


def test_conform_to_schema_fills_missing_values_with_defaults(spark):
    records = [(1, None), (2, (math.nan, None)), (3, (2.5, True))]
    requests_df = small_table(spark, records, "id int, r struct<a: double, b: boolean>")
    inputs = [
        Field("a", "double", 0),
        Field("b", "boolean", False),
        Field("absent", "array<string>", []),
    ]
    df = conform_to_schema(
        requests_df, inputs, [Field("out", "string", "standard")], record="r"
    ).drop("r")
    assert rows(df) == [
        (1, 0, False, [], "standard"),
        (2, 0, False, [], "standard"),
        (3, 2.5, True, [], "standard"),
    ]
