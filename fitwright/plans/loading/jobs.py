"""Ingestion jobs that write malformed lines to a quarantine table instead of dropping them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fitwright.functions.columns import case_when
from fitwright.functions.numbers import parse_integer
from fitwright.functions.text import without_placeholders
from fitwright.functions.vectors import class_of
from fitwright.operators.frames import ensure_min_partitions
from fitwright.operators.prepare.scale import scale_max_abs
from fitwright.plans.datasets import MEDAL_FIELDS, SAMPLE_WIDTHS, load_medal_rows
from fitwright.sources.outputs import JobOutput
from fitwright.sources.scratch import checkpoint
from fitwright.sources.tables import load_table
from fitwright.sources.vectors import VectorDimensions, parse_labelled_vectors


def medal_lines_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw medal CSV lines into typed columns and flag which lines are well formed.

    Writes well-formed rows to `medals` and malformed rows, with file name and line number, to
    `quarantine`. A non-integer count becomes null and does not make its line malformed.
    """
    medal_counts = {name: parse_integer(name) for name in ("gold", "silver", "bronze")}
    team = without_placeholders("team", ["NA", ""])
    lines = checkpoint(
        load_medal_rows(spark, data_dir).withColumns({"team": team, **medal_counts})
    )
    with JobOutput(spark, "medal_lines_load", output_dir) as output:
        output.report(
            "medals",
            lines.where("well_formed").select("line_id", "file_name", *MEDAL_FIELDS),
        )
        output.report(
            "quarantine",
            lines.where("NOT well_formed").drop("well_formed", *MEDAL_FIELDS),
        )
    return lines.select("line_id", "file_name", "well_formed", *MEDAL_FIELDS)


def labelled_vectors_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sample lines as input and target vectors, max-abs scaled per dataset.

    Writes them with their class label to `vectors`. Lines that do not match their dataset's
    dimensions, or belong to an unknown dataset, are written to `quarantine`.
    """
    dataset_cases = [
        (col("dataset") == name, dims) for name, dims in SAMPLE_WIDTHS.items()
    ]
    expected_dims = VectorDimensions(
        case_when((condition, dims.inputs) for condition, dims in dataset_cases),
        case_when((condition, dims.targets) for condition, dims in dataset_cases),
    )
    lines = ensure_min_partitions(load_table(spark, data_dir, "sample_lines"))
    parsed = checkpoint(
        parse_labelled_vectors(lines, "raw_line", expected_dims).withColumn(
            "raw_line", expr("if(is_valid, NULL, raw_line)")
        )
    )
    with JobOutput(spark, "labelled_vectors_load", output_dir) as output:
        output.report("quarantine", parsed.where("NOT is_valid").select(lines.columns))
        valid_df = parsed.where("is_valid").select(
            "line_id", "dataset", "inputs", "targets"
        )
        scaled = scale_max_abs(valid_df, ["inputs", "targets"], by=["dataset"])
        return output.write("vectors", scaled.withColumn("label", class_of("targets")))
