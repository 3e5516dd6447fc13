"""Queries that profile the input tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, try_divide

from fitwright.functions.text import split_tokens
from fitwright.operators.correlation import correlations, compute_target_correlations
from fitwright.operators.distributions import compute_histogram
from fitwright.operators.frames import union_with_label, get_string_columns
from fitwright.operators.groups import (
    aggregate_by,
    profile_groups,
    map_columns,
    transpose_profile,
)
from fitwright.operators.normality import check_normality
from fitwright.operators.ordering import (
    select_head_and_tail,
    add_successive_differences,
)
from fitwright.operators.outliers import box_stats, count_outliers, find_outliers
from fitwright.operators.prepare.encode import encode_ordinal
from fitwright.operators.profile import (
    all_complete,
    approximate_cardinality,
    frequencies,
    missing_profile,
    rows_with_gaps,
    summarize,
)
from fitwright.operators.quantiles import (
    compute_approximate_quantiles,
    compute_grouped_quantiles,
)
from fitwright.plans.datasets import (
    ACCOUNT_CATEGORICAL_COLUMNS,
    ACCOUNT_NUMERIC_COLUMNS,
    HAPPINESS_MEASURES,
    HAPPINESS_TOTALS,
    LISTING_FEATURES,
    TRIP_MEASURES,
    load_non_student_accounts,
)
from fitwright.sources.outputs import JobOutput
from fitwright.sources.tables import load_table

AD_NUMERIC_COLUMNS = ("build_year", "mileage", "price")


def _load_non_null_ads(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load_table(spark, data_dir, "car_ads").where(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: list[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    profiles = {
        name: profile_fn(load_table(spark, data_dir, name)) for name in table_names
    }
    return union_with_label(profiles, "table_name")


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range, exact quartiles, sum, mean and dispersion of each numeric ad column."""
    ads_df = load_table(spark, data_dir, "car_ads")
    return summarize(ads_df, ["build_year", "mileage", "vol_engine", "price"])


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and each type of placeholder per column in the four tables with the worst data quality."""
    return _profile_tables(
        spark, data_dir, ["car_ads", "video_games", "apps", "trips"], missing_profile
    )


def incomplete_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the happiness rows that have missing values, with the names of the affected columns.

    The region is not checked, since one edition has none. Reports the table's `completeness`.
    """
    happiness_df = load_table(spark, data_dir, "happiness_scores").drop("world_region")
    with JobOutput(spark, "incomplete_rows", output_dir) as output:
        output.report("completeness", all_complete, happiness_df)
        return rows_with_gaps(happiness_df).select(
            "row_id", "edition", "missing_columns", "n_missing"
        )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and proportions of the ads' categories, ranked by ascending frequency."""
    ads_df = load_table(spark, data_dir, "car_ads")
    return frequencies(ads_df, ["mark", "car_model", "fuel", "city", "province"])


def amenity_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each amenity in the listings, ranked by ascending frequency."""
    amenities_df = load_table(spark, data_dir, "listings").select(
        explode(split_tokens("amenities"))
    )
    counts_df = frequencies(amenities_df, amenities_df.columns)
    return counts_df.drop("column_name").withColumnRenamed("category", "amenity")


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each string column, to distinguish categories from identifiers."""

    def estimate_cardinality(df: DataFrame) -> DataFrame:
        return approximate_cardinality(df, get_string_columns(df))

    return _profile_tables(
        spark, data_dir, ["wine_reviews", "car_ads"], estimate_cardinality
    )


def quantiles_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles and the interquartile range of price and mileage per car model."""
    ads_df = _load_non_null_ads(spark, data_dir, "car_model")
    probabilities = {
        f"q{percent}": percent / 100 for percent in (25, 30, 50, 60, 75, 85)
    }
    quantiles_df = compute_grouped_quantiles(
        ads_df, ["car_model"], ["price", "mileage"], probabilities
    )
    return quantiles_df.withColumn("iqr", expr("q75 - q25"))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price and mileage percentiles per car make in a single pass, with at most 0.1% rank error."""
    ads_df = _load_non_null_ads(spark, data_dir, "mark")
    return compute_approximate_quantiles(
        ads_df, ["mark"], ["price", "mileage"], [5, 25, 50, 75, 85, 95]
    )


def box_plot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics and outlier counts for the listings' numeric features."""
    return box_stats(load_table(spark, data_dir, "listings"), LISTING_FEATURES)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ads whose price is a box-plot outlier within their car model."""
    ads_df = _load_non_null_ads(spark, data_dir, "car_model", "price").select(
        "ad_id", "car_model", "price"
    )
    return find_outliers(ads_df, "price", by=["car_model"])


def normality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test on build year, mileage and price per car model."""
    ads_df = _load_non_null_ads(spark, data_dir, "car_model")
    return check_normality(ads_df, AD_NUMERIC_COLUMNS, key="ad_id", by=["car_model"])


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the ads' build year, mileage and price, each with 30 equal-width bins."""
    return compute_histogram(load_table(spark, data_dir, "car_ads"), AD_NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each unique pair of numeric happiness columns."""
    happiness_df = load_table(spark, data_dir, "happiness_scores")
    return correlations(happiness_df, [*HAPPINESS_TOTALS, *HAPPINESS_MEASURES])


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen predictors by their correlation with the card balance of non-student accounts."""
    accounts_df = load_non_student_accounts(spark, data_dir).where(
        "balance IS NOT NULL"
    )
    encoded_df = encode_ordinal(accounts_df, ACCOUNT_CATEGORICAL_COLUMNS)
    return compute_target_correlations(
        encoded_df, "balance", [*ACCOUNT_NUMERIC_COLUMNS, *ACCOUNT_CATEGORICAL_COLUMNS]
    )


def group_profile_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two happiness editions side by side: row count and "mean (sd)" of every measure."""
    happiness_df = load_table(spark, data_dir, "happiness_scores")
    profile_df = profile_groups(happiness_df, "edition", HAPPINESS_MEASURES)
    return transpose_profile(profile_df, "edition", [2016, 2017])


def successive_price_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute change in price and mileage between consecutive ads for the same model."""
    ads_df = _load_non_null_ads(spark, data_dir, "car_model", "posted_at")
    differences_df = add_successive_differences(
        ads_df.select("ad_id", "car_model", "posted_at", "price", "mileage"),
        ["price", "mileage"],
        order_by=["posted_at", "ad_id"],
        by=["car_model"],
    )
    return differences_df.select(
        "ad_id", "car_model", "price_difference", "mileage_difference"
    )


def sorted_head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six cheapest ads, the 23rd cheapest and the six most expensive, with their sort positions."""
    ads_df = _load_non_null_ads(spark, data_dir, "price").select(
        "ad_id", "car_model", "price"
    )
    return select_head_and_tail(ads_df, ["price", "ad_id"], also=[23])


def aggregate_by_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count box-plot outliers per car make, as an example of a custom aggregation."""
    ads_df = _load_non_null_ads(spark, data_dir, "mark").select(
        "ad_id", "mark", *AD_NUMERIC_COLUMNS
    )
    counts_df = aggregate_by(
        ads_df, ["mark"], AD_NUMERIC_COLUMNS, count_outliers, suffix="_outliers"
    )
    return counts_df.withColumnRenamed("n_rows", "n_ads")


def map_columns_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of the commute measurements, as an example of a custom column function."""

    def z_score(value: Column, mean: Column, stddev: Column) -> Column:
        return try_divide(value - mean, stddev)

    trips_df = load_table(spark, data_dir, "trips").select("trip_id", *TRIP_MEASURES)
    return map_columns(trips_df, TRIP_MEASURES, z_score)
