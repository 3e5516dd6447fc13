"""Helpers for reading test tables without Spark and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fitwright.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    ]
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_column(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name}"
    if pa.types.is_list(actual.type):
        assert (
            actual.value_lengths().to_pylist() == expected.value_lengths().to_pylist()
        ), name
        _assert_same_column(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, name
    values = [
        column.drop_null().to_numpy(zero_copy_only=False)
        for column in (actual, expected)
    ]
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=1e-9, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(*values, err_msg=name)


def read_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read a table into pandas, indexed by its first column, with non-finite floats replaced by NaN."""
    pdf = pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()
    float_columns = pdf.select_dtypes("float").columns
    pdf[float_columns] = pdf[float_columns].where(np.isfinite(pdf[float_columns]))
    return pdf.set_index(pdf.columns[0]).sort_index()


def read_output(output_dir: Path, name: str) -> pd.DataFrame:
    return pq.read_table(output_dir / name).to_pandas()


def to_spark_df(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def to_indexed_pandas(df: DataFrame, *key_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas().set_index(list(key_columns)).sort_index()
    assert pdf.index.is_unique
    return pdf


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def as_numbers(texts: pd.Series) -> pd.Series:
    numbers = pd.to_numeric(texts.str.strip(" "), errors="coerce").astype(float)
    return numbers.where(np.isfinite(numbers))


def read_samples(data_dir: str, dataset: str, num_fields: int) -> pd.DataFrame:
    """Parse the valid lines of a laboratory dataset into one numeric column per field."""
    lines = read_table(data_dir, "sample_lines")
    matching_lines = lines.raw_line[
        (lines.dataset == dataset) & (lines.raw_line.str.count(",") == num_fields - 1)
    ]
    return matching_lines.str.split(",", expand=True).apply(as_numbers).dropna()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
