"""Shared reports that several jobs write under the same names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitwright.operators.frames import get_string_columns
from fitwright.operators.metrics import binary_metrics, confusion_counts
from fitwright.operators.profile import cardinality, missing_profile
from fitwright.sources.outputs import JobOutput


def report_input_profile(
    output: JobOutput, df: DataFrame, distinct_counts: bool = True
) -> None:
    """Report `missing_values` for all columns and, optionally, `distinct_counts` for the string columns."""
    output.report("missing_values", missing_profile, df)
    if distinct_counts:
        output.report("distinct_counts", cardinality, df, get_string_columns(df))


def unpivot_predictions(df: DataFrame, prediction_cols: Mapping[str, str]) -> DataFrame:
    """Unpivot one prediction column per model into rows of `actual`, `model_name` and `predicted`."""
    columns = [
        col(column).alias(model_name) for model_name, column in prediction_cols.items()
    ]
    return df.unpivot("actual", columns, "model_name", "predicted")


def report_classifiers(
    output: JobOutput, test_df: DataFrame, prediction_cols: Mapping[str, str]
) -> None:
    """Report the `test_confusion` matrices and `test_metrics` for boolean predictions of `actual`."""
    unpivoted_df = unpivot_predictions(test_df, prediction_cols)
    group_cols = ["model_name"]
    output.report(
        "test_confusion",
        confusion_counts,
        unpivoted_df,
        "actual",
        "predicted",
        [False, True],
        group_cols,
    )
    output.report(
        "test_metrics", binary_metrics, unpivoted_df, "actual", "predicted", group_cols
    )
