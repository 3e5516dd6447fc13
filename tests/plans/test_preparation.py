"""Test the preparation jobs that cannot be expressed in SQL, and the output tables of the remaining jobs."""

import csv

import numpy as np
import pandas as pd
import pytest
from pandas.testing import assert_frame_equal

from fitwright.functions.significance import shapiro_wilk
from fitwright.plans.datasets import HAPPINESS_MEASURES
from fitwright.plans.preparation import jobs
from tests.helpers import as_numbers, to_indexed_pandas, read_output, read_table
from tests.plans.checks import (
    assert_balanced_folds,
    assert_profiles_raw_rows,
    assert_stratified,
    record_csv_scans,
)

MEASURES = list(HAPPINESS_MEASURES)


def is_normal(column: pd.Series) -> bool:
    return (shapiro_wilk(column.dropna().to_numpy()[:5000])[1] or 0) > 0.05


def test_split_is_exactly_stratified_and_unbiased_by_id_or_price(
    spark, data_dir, tmp_path
):
    result = to_indexed_pandas(
        jobs.stratified_split_and_folds(spark, data_dir, tmp_path), "ad_id"
    )
    ads = read_table(data_dir, "car_ads").dropna(subset="price")
    assert result.high_price.equals(ads.price > ads.price.quantile(0.85))
    assert result.in_train.equals(result.fold > 0)
    assert_balanced_folds(result.high_price, result.fold)
    for order in (ads.index, ads.price.sort_values().index):
        for decile in np.array_split(result.in_train[order].to_numpy(), 10):
            assert abs(decile.mean() - 0.8) <= 2 / np.sqrt(len(decile))
    for name, mask in (("train", result.in_train), ("test", ~result.in_train)):
        written = read_output(tmp_path, name).set_index("ad_id").sort_index()
        assert_frame_equal(written[ads.columns], ads[mask], check_dtype=False)


def test_stored_training_keys_reproduce_reported_split_balance(
    spark, data_dir, tmp_path
):
    result = to_indexed_pandas(
        jobs.stored_split_balance(spark, data_dir, tmp_path),
        "part",
        "column_name",
        "category",
    )
    wines = read_table(data_dir, "wine_reviews").query(
        "country in ('Argentina', 'France', 'Italy')"
    )
    wines = wines.dropna(subset="price")
    wines["cheap"] = np.where(
        wines.price <= wines.price.quantile(0.25), "true", "false"
    )
    wines["part"] = np.where(
        wines.index.isin(read_output(tmp_path, "training_keys").review_id),
        "train",
        "test",
    )
    assert_stratified(wines.cheap, wines.part == "train")
    groups = (
        wines.melt("part", ["cheap", "country"]).groupby(["part", "variable"]).value
    )
    assert result.n.to_dict() == groups.value_counts().to_dict()
    assert result.share.to_dict() == groups.value_counts(normalize=True).to_dict()


def test_drops_columns_correlated_with_earlier_retained_column(
    spark, data_dir, tmp_path
):
    result = to_indexed_pandas(
        jobs.drop_correlated_features(spark, data_dir, tmp_path), "column_name"
    )
    columns = [
        *MEASURES,
        "happiness_score",
        "happiness_rank",
        "score_low",
        "score_high",
    ]
    corr = read_table(data_dir, "happiness_scores")[columns].dropna().corr()
    retained = []
    for name in columns:
        correlated = [other for other in retained if abs(corr[name][other]) > 0.8]
        assert result.kept[name] == (not correlated)
        if correlated:
            assert result.because_of[name] == correlated[0]
            assert result.r[name] == pytest.approx(corr[name][correlated[0]])
        else:
            retained.append(name)
    assert (
        set(read_output(tmp_path, "features")) & set(columns)
        == set(retained)
        != set(columns)
    )


def test_imputes_nulls_with_mean_or_median_per_edition(spark, data_dir, tmp_path):
    result = to_indexed_pandas(
        jobs.impute_by_normality(spark, data_dir, tmp_path), "row_id"
    )
    editions = read_table(data_dir, "happiness_scores").groupby("edition")[MEASURES]

    def impute(column: pd.Series) -> pd.Series:
        return column.fillna(column.mean() if is_normal(column) else column.median())

    expected = pd.concat(group.apply(impute) for _, group in editions).sort_index()
    assert_frame_equal(result[MEASURES], expected, rtol=1e-12)
    assert len(read_output(tmp_path, "fill_choices")) == 14


def test_uses_z_scores_for_normal_columns_and_robust_scaling_otherwise(
    spark, data_dir, tmp_path
):
    result = to_indexed_pandas(
        jobs.scale_by_normality(spark, data_dir, tmp_path), "row_id"
    )
    happiness = read_table(data_dir, "happiness_scores")[MEASURES]

    def scale(column: pd.Series) -> pd.Series:
        if is_normal(column):
            return (column - column.mean()) / column.std()
        return (column - column.median()) / (
            column.quantile(0.75) - column.quantile(0.25)
        )

    assert_frame_equal(result, happiness.apply(scale), rtol=1e-9)
    methods = read_output(tmp_path, "scaling").set_index("column_name").choice
    assert ((methods[MEASURES] == "zscore") == happiness.apply(is_normal)).all()


def test_drops_unusable_columns_from_output_tables(spark, data_dir, tmp_path):
    verdicts = to_indexed_pandas(
        jobs.unusable_columns(spark, data_dir, tmp_path), "table_name", "column_name"
    )
    for name in ("wine_reviews", "trips"):
        expected = read_table(data_dir, name).drop(
            columns=verdicts.loc[name].query("verdict != 'keep'").index
        )
        written = read_output(tmp_path, name)
        assert (len(written), list(written)[1:]) == (len(expected), list(expected))


def test_winsorized_table_preserves_nulls(spark, data_dir, tmp_path):
    limits = to_indexed_pandas(
        jobs.winsorize_until_clean(spark, data_dir, tmp_path), "column_name"
    )
    happiness = read_table(data_dir, "happiness_scores")[MEASURES]
    written = read_output(tmp_path, "clamped").set_index("row_id").sort_index()
    assert_frame_equal(
        written[MEASURES],
        happiness.clip(limits.lower_limit, limits.upper_limit, axis=1),
    )


def test_reported_bin_sizes_match_result(spark, data_dir, tmp_path):
    result = to_indexed_pandas(
        jobs.discretize_columns(spark, data_dir, tmp_path), "ad_id"
    )
    sizes = (
        read_output(tmp_path, "bins").query("n > 0").set_index(["column_name", "bin"]).n
    )
    assert sizes.to_dict() == result.melt().value_counts().to_dict()


def test_single_ads_csv_is_parsed_once_across_partitions(
    spark, data_root, tmp_path, small_file_parts, monkeypatch
):
    source_dir = str(data_root / "sf0.001")
    scans = record_csv_scans(monkeypatch)
    ads = read_table(source_dir, "car_ads")
    ads.convert_dtypes().to_csv(
        tmp_path / "ads.csv", na_rep="NA", quoting=csv.QUOTE_NONNUMERIC
    )
    result = to_indexed_pandas(
        jobs.ad_table_from_one_csv(spark, str(tmp_path / "ads.csv"), tmp_path), "ad_id"
    )
    assert list(scans) == ["adverts"] and scans["adverts"] > 10

    priced_ads = ads.assign(vol_engine=as_numbers(ads.vol_engine)).dropna(
        subset="price"
    )
    categorical = priced_ads[["mark", "car_model", "fuel"]].mask(
        lambda df: df.isin(["", " ", "-"])
    )
    numeric = priced_ads[["build_year", "mileage", "vol_engine"]].astype(float)
    label = (priced_ads.price > priced_ads.price.quantile(0.85)).rename("high_price")
    fill_values = {**categorical.mode().iloc[0], **numeric.median()}
    assert_frame_equal(
        result, pd.concat([label, categorical, numeric], axis=1).fillna(fill_values)
    )
    reported = read_output(tmp_path, "fill_values").set_index("column_name")
    assert {**reported["mode"].dropna(), **reported["median"].dropna()} == fill_values
    assert_profiles_raw_rows(tmp_path, source_dir, "car_ads")
    distinct_counts = (
        read_output(tmp_path, "distinct_counts").set_index("column_name").n_distinct
    )
    assert (
        distinct_counts.to_dict() == ads.reset_index().nunique(dropna=False).to_dict()
    )
