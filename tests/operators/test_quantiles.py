"""Test exact quantiles against a sort-based reference, using values that break naive bucketing."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from fitwright.operators.quantiles import (
    LOWER_HINGE,
    UPPER_HINGE,
    compute_grouped_quantiles,
    quantile,
    compute_quantiles,
)
from fitwright.operators.selection import compute_order_statistics
from fitwright.sources.tables import small_table
from tests.helpers import to_indexed_pandas, to_spark_df

PROBABILITIES = [0, 0.05, 0.3, Fraction(1, 3), 0.5, 0.925, 1]


def reference_quantile(values: pd.Series, probability) -> float:
    sorted_values = sorted(values)
    position = Fraction(str(probability)) * (len(values) - 1)
    lower = Fraction(sorted_values[math.floor(position)])
    upper = Fraction(sorted_values[math.ceil(position)])
    return float(lower + (upper - lower) * (position % 1))


@pytest.fixture(scope="module")
def awkward() -> pd.DataFrame:
    rng, n = np.random.default_rng(1), 6001
    return pd.DataFrame(
        {
            "signed": rng.normal(size=n),
            "far_from_zero": 1e12 + rng.random(n),
            "nested": 1 + 10.0 ** -rng.integers(3, 15, n) * rng.random(n),
            "any_size": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-320, 300, n),
            "mostly_one_value": np.where(
                rng.random(n) < 0.6, -0.0, rng.integers(0, 9, n)
            ),
            "with_gaps": np.where(
                rng.random(n) < 0.4, rng.choice([np.nan, np.inf], n), rng.random(n)
            ),
        }
    )


@pytest.mark.parametrize("gaps_as_median", [False, True])
def test_quantiles_match_numpy(spark, awkward, gaps_as_median):
    result = compute_quantiles(
        to_spark_df(spark, awkward), list(awkward), PROBABILITIES, gaps_as_median
    )
    for name, column in awkward.replace(np.inf, np.nan).items():
        values = column.fillna(column.median()) if gaps_as_median else column.dropna()
        expected = np.quantile(values, list(map(float, PROBABILITIES)))
        assert list(result[name].values()) == pytest.approx(
            expected, rel=1e-14, abs=0
        ), name


def test_order_statistics_preserve_large_integer_precision(spark):
    df = spark.range(2**62, 2**62 + 20_000).selectExpr("0 AS series", "id AS value")
    assert compute_order_statistics(df, lambda _: [7777])[0].at == {7777: 2**62 + 7776}


@pytest.mark.parametrize(
    ("n", "hinges"),
    [
        (1, [1, 1]),
        (2, [1, 2]),
        (3, [1.5, 2.5]),
        (4, [1.5, 3.5]),
        (5, [2, 4]),
        (6, [2, 5]),
    ],
)
def test_hinges_are_medians_of_lower_and_upper_halves(spark, n, hinges):
    df = spark.range(1, n + 1)
    assert (
        list(compute_quantiles(df, ["id"], [LOWER_HINGE, UPPER_HINGE])["id"].values())
        == hinges
    )
    grouped_df = compute_grouped_quantiles(
        df, [], ["id"], {"low": LOWER_HINGE, "high": UPPER_HINGE}
    )
    assert list(grouped_df.select("low", "high").first()) == hinges


def test_quantile_is_none_when_all_values_are_missing(spark):
    assert (
        quantile(small_table(spark, [[None], [math.nan]], "x double"), "x", 0.5) is None
    )


def test_quantile_rejects_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="probability"):
        quantile(spark.range(3), "id", 85)


def test_grouped_quantiles_handle_skewed_and_null_groups(
    spark, awkward, any_group_size
):
    groups = np.random.default_rng(2).choice(
        ["hot"] * 30 + [None, *"abcdefghij"], len(awkward)
    )
    columns = list(awkward)
    df = to_spark_df(spark, awkward.assign(group=groups))
    quantiles_df = compute_grouped_quantiles(
        df,
        ["group"],
        columns,
        {f"q{i}": probability for i, probability in enumerate(PROBABILITIES)},
    )
    result = to_indexed_pandas(quantiles_df.fillna("none"), "group", "column_name")
    melted_pdf = (
        awkward.replace(np.inf, np.nan)
        .assign(group=pd.Series(groups).fillna("none"))
        .melt("group", columns)
    )
    assert len(result) == 12 * len(columns)
    for key, values in melted_pdf.dropna().groupby(["group", "variable"]).value:
        expected = [
            len(values),
            *(reference_quantile(values, probability) for probability in PROBABILITIES),
        ]
        assert result.loc[key].tolist() == pytest.approx(
            expected, rel=1e-13, abs=math.ulp(0.0)
        ), key
