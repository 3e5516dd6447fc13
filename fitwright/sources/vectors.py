"""Parse lines of delimited numbers into input and target vectors."""

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, size, split, when

from fitwright.functions.numbers import DECIMAL_PATTERN
from fitwright.operators.frames import with_columns_no_pushdown


class VectorDimensions(NamedTuple):
    """The number of input values at the start of a line and the number of target values after them."""

    inputs: int | Column
    targets: int | Column


def parse_labelled_vectors(
    lines: DataFrame, column: str, dimensions: VectorDimensions, separator: str = ","
) -> DataFrame:
    """Add `is_valid`, `inputs` and `targets` columns to a DataFrame of text lines.

    A line is valid if it contains exactly the declared number of finite decimal values. Invalid
    lines are kept with null vectors, so that the caller can count or quarantine them.
    """
    separator_pattern = re.escape(separator)
    is_numeric = col(column).rlike(
        rf"\A{DECIMAL_PATTERN}(?:{separator_pattern}{DECIMAL_PATTERN})*+\z"
    )
    parsed = when(is_numeric, split(column, separator_pattern).cast("array<double>"))
    values = col("_values")
    is_valid = (
        (size(values) == dimensions.inputs + dimensions.targets)
        & (array_max(values) < math.inf)
        & (array_min(values) > -math.inf)
    )
    vectors = {
        "inputs": F.slice(values, 1, dimensions.inputs),
        "targets": F.slice(values, dimensions.inputs + 1, dimensions.targets),
    }
    return (
        with_columns_no_pushdown(lines, {"_values": parsed})
        .withColumn("is_valid", is_valid.eqNullSafe(True))
        .withColumns(
            {name: when(col("is_valid"), vector) for name, vector in vectors.items()}
        )
        .drop("_values")
    )


def read_labelled_vectors(
    spark: SparkSession, path: str, dimensions: VectorDimensions, separator: str = ","
) -> DataFrame:
    """Read headerless text files into `raw_line`, `is_valid`, `inputs` and `targets` columns."""
    lines = spark.read.text(path).toDF("raw_line")
    return parse_labelled_vectors(lines, "raw_line", dimensions, separator)
