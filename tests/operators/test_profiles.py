"""Test data profiling on small tables with edge-case rows."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from fitwright.functions.significance import shapiro_wilk
from fitwright.operators import blocks
from fitwright.operators.correlation import (
    correlations,
    compute_target_correlations,
    drop_correlated,
)
from fitwright.operators.distributions import density, compute_histogram
from fitwright.operators.groups import aggregate_by, map_columns
from fitwright.operators.moments import Moments
from fitwright.operators.normality import check_normality, shape_normality
from fitwright.operators.outliers import box_stats, find_outliers
from fitwright.operators.profile import (
    all_complete,
    cardinality,
    missing_profile,
    modes,
    summarize,
)
from fitwright.sources.tables import small_table
from tests.helpers import rows, to_spark_df


@pytest.fixture
def dirty(spark):
    values = [
        ("b", 1.0, None),
        ("a", math.nan, None),
        ("", math.inf, None),
        ("NaN", None, None),
        (None, 3.0, None),
    ]
    return small_table(spark, values, "text string, number double, nothing int")


def test_nan_counts_as_missing_but_infinity_and_nan_string_do_not(dirty):
    counts_df = missing_profile(dirty).select(
        "column_name", "n_null", "n_empty", "missing_share"
    )
    assert rows(counts_df) == [
        ("nothing", 5, 0, 1.0),
        ("number", 2, 0, 0.4),
        ("text", 1, 1, 0.4),
    ]
    assert rows(all_complete(dirty.drop("nothing"))) == [(5, 3, False)]


def test_summarize_skips_non_finite_and_non_numeric_values(dirty):
    assert rows(summarize(dirty, ["number", "text"])) == [
        ("number", 2, 3, 1, 1.5, 2, 2.5, 3, 4, 2, 2, math.sqrt(2)),
        ("text", 0, 5, *[None] * 9),
    ]


def test_null_counts_as_distinct_value_but_is_excluded_from_mode(dirty):
    assert rows(cardinality(dirty, ["text", "nothing"])) == [
        ("nothing", 1, 1.0),
        ("text", 5, 0.4),
    ]
    assert modes(dirty, ["text", "nothing"]) == {"text": "", "nothing": None}


def test_box_stats_and_outliers_match_known_values(spark):
    ranks = [1, 2, 3, 52, 103, 154, 201, 202, 203, 204, 205]
    known_speeds = [
        112.2,
        114.4,
        119.0,
        124.9,
        127.4,
        129.8,
        137.1,
        137.7,
        137.8,
        138.0,
        140.9,
    ]
    speeds_df = to_spark_df(
        spark, pd.DataFrame({"speed": np.interp(range(1, 206), ranks, known_speeds)})
    )
    expected = ("speed", 205, 119.0, 124.9, 127.4, 129.8, 137.1, 126.8593, 127.9407, 6)
    assert rows(box_stats(speeds_df, ["speed"])) == [pytest.approx(expected)]
    expected_outliers = [
        (speed, "low" if speed < 119 else "high")
        for speed in known_speeds[:2] + known_speeds[-4:]
    ]
    assert (
        rows(find_outliers(speeds_df, "speed").select("speed", "side"))
        == expected_outliers
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_normality_check_uses_first_5000_non_null_values(spark, by, any_group_size):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"id": range(9000), "team": "a", "full": rng.normal(size=9000)})
    pdf["holes"] = pdf.full.where(rng.random(9000) < 0.7)
    pdf["sparse"] = pdf.full.where(rng.random(9000) < 0.3)
    columns = ["full", "holes", "sparse"]
    result_df = check_normality(
        to_spark_df(spark, pdf.sample(frac=1, random_state=0)), columns, "id", by
    )
    samples = {name: pdf[name].dropna().to_numpy()[:5000] for name in columns}
    assert rows(
        result_df.select("column_name", "n_values", "n_tested", "w", "p_value")
    ) == [
        pytest.approx((name, pdf[name].count(), len(sample), *shapiro_wilk(sample)))
        for name, sample in samples.items()
    ]


def test_shape_normality_uses_all_rows_and_is_null_for_constant_column(spark):
    df = spark.range(20_000).selectExpr(
        "randn(1) AS bell", "if(id < 6000, bell, exp(bell)) AS late", "0.1D AS flat"
    )
    result_df = shape_normality(df, df.columns).select(
        "column_name", "n_values", "is_normal"
    )
    assert rows(result_df) == [
        ("bell", 20_000, True),
        ("flat", 20_000, None),
        ("late", 20_000, False),
    ]


def test_histogram_keeps_empty_bins_and_assigns_edge_values_to_upper_bin(spark):
    df = small_table(
        spark,
        [(0, 7, None), (1, 7, None), (4, 7, None)],
        "a int, same int, nothing int",
    )
    counts = rows(
        compute_histogram(df, df.columns, bins=4).select("column_name", "bin", "n")
    )
    assert [n for *_, n in counts] == [1, 1, 0, 1, 3, 0, 0, 0]


def test_density_is_null_for_constant_column(spark):
    density_df = density(
        spark.range(50).selectExpr("id", "0.1D AS same"), ["id", "same"], points=8
    )
    assert rows(
        density_df.groupBy("column_name").agg(
            count("x").alias("x"), count("density").alias("y")
        )
    ) == [
        ("id", 8, 8),
        ("same", 8, 0),
    ]


@pytest.mark.parametrize("widest", [0, 16], ids=["matrix products", "aggregates"])
def test_moments_merge_accurately_across_partitions_with_large_offset(
    spark, monkeypatch, many_slices, widest
):
    monkeypatch.setattr("fitwright.operators.moments.AGGREGATED_COLUMNS", widest)
    monkeypatch.setattr(blocks, "COLLECTED_PARTIALS", 3)
    pdf = pd.DataFrame(
        1e9 + np.random.default_rng(6).normal(size=(500, 2)), columns=["a", "b"]
    )
    moments = Moments.of(to_spark_df(spark, pdf).repartition(20), ["a", "b"])
    np.testing.assert_allclose(moments.scatter / 499, (pdf - 1e9).cov(), atol=1e-6)


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(0, 21, numPartitions=7).selectExpr(
        "id", "-2 * id AS down", "0.1D AS same"
    )
    assert [r for *_, r in rows(correlations(df, df.columns))] == [
        None,
        pytest.approx(-1),
        None,
    ]
    assert rows(compute_target_correlations(df, "id", ["down", "same"])) == [
        ("down", 21, pytest.approx(-1), True),
        ("same", 21, None, False),
    ]
    assert drop_correlated(df, df.columns)[0].columns == ["id", "same"]


def test_callback_receives_statistics_by_parameter_name(spark):
    df = small_table(
        spark,
        [("a", 1), ("a", 2), ("a", 9), (None, 4), (None, None)],
        "team string, x int",
    )

    def centre_and_scale(value, median, maximum, factor=10):
        return factor * (value - median) / maximum

    def count_above_mean(value, mean):
        return count_if(value > mean)

    assert [x for _, x in rows(map_columns(df, ["x"], centre_and_scale))] == [
        None,
        10 / 9,
        -20 / 9,
        -10 / 9,
        60 / 9,
    ]
    assert [x for _, x in rows(map_columns(df, ["x"], centre_and_scale, ["team"]))] == [
        None,
        0,
        -10 / 9,
        0,
        70 / 9,
    ]
    assert rows(aggregate_by(df, ["team"], ["x"], count_above_mean)) == [
        (None, 2, 0),
        ("a", 3, 1),
    ]
    assert rows(aggregate_by(df, ["team"], ["x"], F.sum)) == [
        (None, 2, 4),
        ("a", 3, 12),
    ]
    with pytest.raises(ValueError, match="kurtosis"):
        map_columns(df, ["x"], lambda value, kurtosis: value)
