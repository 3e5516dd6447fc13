"""Read CSV files with headers, and parse raw CSV lines stored in a DataFrame column."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import StructType

from fitwright.operators.frames import (
    with_columns_no_pushdown,
    sentinels_to_null,
    get_string_columns,
)
from fitwright.sources.csv_pieces import split_csv_files, ends_in_quotes

# A file with multiline fields is parsed by a single task up to this size; larger files are split into chunks first.
# Splitting writes the data twice, so it only pays off when the work is spread over many tasks.
WHOLE_FILE_BYTES = 2 * 2**30

# Matches one field: unquoted text and quoted segments in any order. Possessive, so long lines never backtrack.
_FIELD_PATTERN = r'(?:[^,"]++|"[^"]*+")*+'


def normalize_column_name(header: str) -> str:
    """Lowercase a header and replace spaces, dots and other punctuation with underscores."""
    return re.sub(r"\W", "_", header.strip()).lower()


def has_multiline_fields(spark: SparkSession, path: str) -> bool:
    """Return whether any line of the CSV files ends inside a quoted field. The files are scanned in parallel."""
    lines = spark.read.text(path)
    return lines.where(ends_in_quotes(lines.value)).count() > 0


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    line_breaks_in_text: bool | None = None,
) -> DataFrame:
    """Read CSV files with a header row and normalize the column names. NA and blank fields become null.

    Unless a schema is given, types are inferred at the cost of an extra pass. Large files are read in
    parallel; if a quoted field contains a line break, `split_csv_files` splits them into chunks first.
    Pass `line_breaks_in_text`, if known, to skip the scan for multiline fields.
    """
    df = _read_normalized_csv(
        spark, path, line_breaks_in_text, schema=schema, inferSchema=schema is None
    )
    return sentinels_to_null(df, get_string_columns(df), [""])


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: str, line_breaks_in_text: bool | None = None
) -> DataFrame:
    """Read the schema's columns by normalized header name, regardless of their order in the files.

    NA and values that cannot be cast to the column's type become null. Quoted empty strings are preserved.
    Files are split across tasks as in `read_csv_table`.
    """
    raw_df = _read_normalized_csv(spark, path, line_breaks_in_text, enforceSchema=False)
    return raw_df.select(
        *(
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(schema)
        )
    )


def _read_normalized_csv(
    spark: SparkSession,
    path: str,
    line_breaks: bool | None,
    **options: str | bool | None,
) -> DataFrame:
    multiline = (
        has_multiline_fields(spark, path) if line_breaks is None else line_breaks
    )
    if multiline and _get_max_file_size(spark, path) > WHOLE_FILE_BYTES:
        path = split_csv_files(spark, path)
    raw_df = spark.read.csv(
        path, header=True, escape='"', nullValue="NA", multiLine=multiline, **options
    )
    column_names = [normalize_column_name(header) for header in raw_df.columns]
    if len(set(column_names)) < len(column_names):
        raise ValueError(
            f"Headers {raw_df.columns} do not stay distinct as {column_names}."
        )
    return raw_df.toDF(*column_names)


def _get_max_file_size(spark: SparkSession, path: str) -> int:
    """Return the largest file size in bytes. Sizes come from the file listing, so no file is opened."""
    return (
        spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0
    )


def split_csv_lines(df: DataFrame, column: str, fields: Sequence[str]) -> DataFrame:
    """Parse a column of raw CSV lines, adding a `well_formed` flag and one string column per field.

    A line is well formed if its quotes are balanced and it has the expected number of fields; otherwise all
    its fields are null. `from_csv` cannot detect this because it accepts lines truncated inside quotes.
    """
    line = concat(regexp_replace(column, r"\r\z", ""), lit(","))
    raw_fields = when(
        line.rlike(rf"\A(?:{_FIELD_PATTERN},){{{len(fields)}}}\z"),
        regexp_extract_all(line, lit(f"({_FIELD_PATTERN}),")),
    )
    field_cols = {
        name: _unquote(col("_pieces")[index]) for index, name in enumerate(fields)
    }
    return (
        with_columns_no_pushdown(df, {"_pieces": raw_fields})
        .withColumns({"well_formed": col("_pieces").isNotNull(), **field_cols})
        .drop("_pieces")
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)
