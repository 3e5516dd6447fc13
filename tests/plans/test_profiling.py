"""Test the profiling queries that cannot be expressed in SQL: sketch-based estimates and the normality test."""

import numpy as np
import pandas as pd
import pytest

from fitwright.functions.significance import shapiro_wilk
from fitwright.plans.profiling.queries import (
    approx_cardinality,
    approx_quantiles,
    normality_screen,
)
from tests.helpers import to_indexed_pandas, read_table


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    result = to_indexed_pandas(
        approx_cardinality(spark, data_dir), "table_name", "column_name"
    )
    for name in ("wine_reviews", "car_ads"):
        string_df = read_table(data_dir, name).select_dtypes(object)
        profile = result.loc[name].loc[string_df.columns]
        exact_counts = string_df.nunique(dropna=False)
        assert len(result.loc[name]) == string_df.shape[1]
        assert (profile.n_rows == len(string_df)).all()
        assert (profile.has_null == string_df.isna().any()).all()
        assert (
            (profile.estimate - exact_counts).abs()
            <= np.maximum(2, 0.05 * exact_counts)
        ).all()


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    result = to_indexed_pandas(
        approx_quantiles(spark, data_dir), "mark", "column_name", "percent"
    )
    ads = read_table(data_dir, "car_ads").melt("mark", ["price", "mileage"]).dropna()
    groups = ads.groupby(["mark", "variable"]).value
    assert len(result) == 6 * groups.ngroups
    for group_key, values in groups:
        assert result.loc[group_key].estimate.is_monotonic_increasing
        for percent, n, estimate in result.loc[group_key].itertuples():
            assert n == len(values)
            assert (values < estimate).sum() <= (percent / 100 + 0.001) * n + 1
            assert (values <= estimate).sum() >= (percent / 100 - 0.001) * n - 1


def test_normality_screen_covers_every_car_model_and_column(spark, data_dir):
    result = to_indexed_pandas(
        normality_screen(spark, data_dir), "car_model", "column_name"
    )
    ads = read_table(data_dir, "car_ads").melt(
        "car_model", ["build_year", "mileage", "price"]
    )
    groups = ads.groupby(["car_model", "variable"]).value
    for (group_key, column), row in zip(groups, result.itertuples(), strict=True):
        values = column.dropna().to_numpy()
        w, p_value = shapiro_wilk(values[:5000])
        assert (row.Index, row.n_values, row.n_tested) == (
            group_key,
            len(values),
            len(values[:5000]),
        )
        if w is None:
            assert pd.isna([row.w, row.p_value, row.is_normal]).all()
        else:
            assert (row.w, row.p_value) == pytest.approx((w, max(p_value, 1e-9)))
            assert row.is_normal == (p_value > 0.05)
