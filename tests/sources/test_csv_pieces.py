"""Tests for splitting CSV files with multiline fields. All edge-case and malformed input is synthetic."""

import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fitwright.sources import csv, csv_pieces
from fitwright.sources.csv import read_csv_with_schema, read_csv_table
from fitwright.sources.csv_pieces import split_csv_files
from tests.helpers import rows


@pytest.fixture
def all_files_large(monkeypatch, small_file_parts):
    monkeypatch.setattr(csv, "WHOLE_FILE_BYTES", 0)


def quote_field(text):
    return '"' + text.replace('"', '""') + '"'


def generate_edge_case_texts(count, seed):
    rng = random.Random(seed)
    tokens = [
        '"',
        ",",
        "\n",
        "\n",
        "\r",
        "\r\n",
        '",\n7,"',
        "id,name",
        "é🏠",
        "\\",
        " ",
    ]
    return [
        "x" + "".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(count)
    ]


@given(st.lists(st.tuples(st.booleans(), st.booleans()), min_size=1), st.booleans())
def test_quote_state_matches_sequential_scan(transitions, in_quotes):
    for transition, actual in zip(
        transitions,
        csv_pieces._compute_quote_state(*np.array(transitions).T, in_quotes),
    ):
        in_quotes = transition[in_quotes]
        assert actual == in_quotes


@pytest.mark.parametrize("broadcast_chunks", [0, csv_pieces.BROADCAST_CHUNKS])
def test_no_records_are_lost_or_duplicated_at_partition_boundaries(
    spark, tmp_path, monkeypatch, all_files_large, many_slices, broadcast_chunks
):
    monkeypatch.setattr(csv_pieces, "BROADCAST_CHUNKS", broadcast_chunks)
    multi_partition_texts = [
        "1,looks like a record\n" * 900,
        "y" * 10_000,
        '"\n' * 4000,
    ]
    texts = [
        *generate_edge_case_texts(1000, 1),
        *multi_partition_texts,
        *["a,\n"] * 1000,
        *generate_edge_case_texts(1000, 2),
    ]
    lines = (f"{quote_field(text)},{row_id}" for row_id, text in enumerate(texts))
    (tmp_path / "notes.csv").write_bytes("\n".join(["name,id", *lines]).encode())
    df = read_csv_with_schema(spark, str(tmp_path / "notes.csv"), "id int, name string")
    assert rows(df) == list(enumerate(texts))
    assert df.selectExpr("spark_partition_id()").distinct().count() > 10


def test_reads_partitions_where_every_line_toggles_quote_state(
    spark, tmp_path, all_files_large
):
    (tmp_path / "notes.csv").write_bytes(b"name\n" + b'"\n"\n' * 5000)
    assert (
        rows(read_csv_with_schema(spark, str(tmp_path), "name string"))
        == [("\n",)] * 5000
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splitting_preserves_schema_and_rows(
    spark, tmp_path, monkeypatch, small_file_parts, line_end
):
    for seed in range(3):
        lines = [
            f'{n},5" disk,{quote_field(text)},{n / 4}'
            for n, text in enumerate(generate_edge_case_texts(300 * seed, seed))
        ]
        dirty_lines = ["", "7,short", "8,NA,,NA", "8,NA,,NA"][: 2 * seed]
        text = line_end.join(["Row ID,Item,Note,Score", *dirty_lines, *lines, ""])
        (tmp_path / f"{seed}.csv").write_bytes(text.encode())
    unsplit_df = read_csv_table(spark, str(tmp_path))
    monkeypatch.setattr(csv, "WHOLE_FILE_BYTES", 5000)
    split_df = read_csv_table(spark, str(tmp_path))
    assert len(split_df.inputFiles()) > len(unsplit_df.inputFiles()) == 3
    assert (split_df.dtypes, rows(split_df)) == (unsplit_df.dtypes, rows(unsplit_df))


def test_file_truncated_inside_quotes_does_not_affect_other_records(
    spark, tmp_path, all_files_large
):
    for name, text in {
        "a": '1,a\n2,"cut\noff\n',
        "b": '3,"also\n',
        "c": "4,d\n5,e\n",
    }.items():
        (tmp_path / f"{name}.csv").write_text(f"id,name\n{text}")
    actual = rows(read_csv_with_schema(spark, str(tmp_path), "id int, name string"))
    assert actual == [(1, "a"), (2, "cut\noff\n"), (3, "also\n"), (4, "d"), (5, "e")]


def test_splitting_preserves_non_utf8_bytes(spark, tmp_path, small_file_parts):
    header = b"id,name\n"
    record = '1,"é\nÿ"\n'.encode("latin-1")
    (tmp_path / "notes.csv").write_bytes(header + record * 1500)
    part_files = Path(split_csv_files(spark, str(tmp_path)).removeprefix("file:")).glob(
        "part-*"
    )
    assert (
        b"".join(
            part_file.read_bytes().removeprefix(header) for part_file in part_files
        )
        == record * 1500
    )


@pytest.mark.parametrize(
    "files",
    [
        {"a.csv": 'id,name\n1,"a\nb"\n', "b.csv": "name,id\nc,2\n"},
        {"a.csv": 'id,name\r1,"a\nb"\r2,c\r'},
        {"a.csv": '\nid,name\n1,"a\nb"\n'},
        {"year=2016/a.csv": 'id,name\n1,"a\nb"\n'},
        {"a.csv": ""},
    ],
)
def test_files_with_unsupported_layout_are_not_split(spark, tmp_path, files):
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    assert split_csv_files(spark, str(tmp_path)) == str(tmp_path)
