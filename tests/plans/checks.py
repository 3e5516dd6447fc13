"""Shared assertions on job outputs."""

from pathlib import Path

import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame

from fitwright.sources.outputs import JobOutput
from tests.helpers import physical_plan, read_output


def assert_stratified(strata: pd.Series, in_train: pd.Series) -> None:
    for _, stratum_in_train in in_train.groupby(strata):
        assert stratum_in_train.sum() == -(-4 * len(stratum_in_train) // 5)


def assert_balanced_folds(classes: pd.Series, folds: pd.Series) -> None:
    assert_stratified(classes, folds > 0)
    for _, class_folds in folds.groupby(classes):
        sizes = class_folds.value_counts().reindex(range(1, 11), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
        assert class_folds.between(0, 10).all()


def assert_outputs_not_empty(output_dir: Path, *names: str) -> None:
    for name in names:
        assert len(read_output(output_dir, name)) > 0, name


def assert_profiles_raw_rows(
    output_dir: Path, data_dir: str, table_name: str, row_filter: str | None = None
) -> None:
    raw_pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    raw_pdf = raw_pdf.query(row_filter) if row_filter else raw_pdf
    report = read_output(output_dir, "missing_values")
    assert report.column_name.tolist() == list(raw_pdf)
    for row in report.itertuples():
        column = raw_pdf[row.column_name].astype(object)
        expected = [
            len(raw_pdf),
            column.isna().sum(),
            *(
                (column == placeholder).sum()
                for placeholder in ("", " ", "-", "N/A", "tbd")
            ),
        ]
        assert [
            row.n_rows,
            row.n_null,
            row.n_empty,
            row.n_space,
            row.n_dash,
            row.n_na,
            row.n_tbd,
        ] == expected


def assert_reports_skewness_and_kurtosis(
    output_dir: Path, numeric_pdf: pd.DataFrame
) -> None:
    report = (
        read_output(output_dir, "normality")
        .set_index("column_name")
        .loc[list(numeric_pdf)]
    )
    z_scores = (numeric_pdf - numeric_pdf.mean()) / numeric_pdf.std(ddof=0)
    assert report.n_values.tolist() == numeric_pdf.count().tolist()
    assert_allclose(
        [report.skewness, report.excess_kurtosis],
        [(z_scores**3).mean(), (z_scores**4).mean() - 3],
        atol=1e-9,
    )


def assert_reports_outliers(output_dir: Path, numeric_pdf: pd.DataFrame) -> None:
    report = read_output(output_dir, "outliers").set_index("column_name")
    for name, column in numeric_pdf.items():
        values = column.dropna().sort_values()
        lower, upper = (
            take((len(values) + 1) // 2).median() for take in (values.head, values.tail)
        )
        is_outlier = ~values.between(
            lower - 1.5 * (upper - lower), upper + 1.5 * (upper - lower)
        )
        actual = report.loc[
            name, ["n", "lower_hinge", "median", "upper_hinge", "n_outliers"]
        ]
        assert_allclose(
            actual.astype(float),
            [len(values), lower, values.median(), upper, is_outlier.sum()],
        )


def assert_reports_test_scores(
    output_dir: Path, model: str, actual: pd.Series, predicted: pd.Series
) -> None:
    predicted = predicted.astype(bool)
    metrics = read_output(output_dir, "test_metrics").set_index("model_name").loc[model]
    assert metrics.tp == (actual & predicted).sum()
    assert metrics.accuracy == (actual == predicted).mean()
    confusion_matrix = read_output(output_dir, "test_confusion").query(
        "model_name == @model"
    )
    assert len(confusion_matrix) == 4
    for cell in confusion_matrix.itertuples():
        assert cell.n == ((actual == cell.actual) & (predicted == cell.predicted)).sum()


def record_csv_scans(monkeypatch: pytest.MonkeyPatch) -> dict[str, int]:
    """Return a dict, populated as the job runs, mapping each output whose plan scans CSV to its partition count."""
    partition_counts = {}
    original_store = JobOutput._store

    def record_and_store(output: JobOutput, name: str, df: DataFrame) -> None:
        if "FileScan csv" in physical_plan(df):
            partition_counts[name] = df.rdd.getNumPartitions()
        original_store(output, name, df)

    monkeypatch.setattr(JobOutput, "_store", record_and_store)
    return partition_counts
