"""Column lists, filters and dataset loaders shared across plans."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, when

from fitwright.functions.numbers import clean_amount, finite
from fitwright.functions.text import split_tokens
from fitwright.functions.vectors import class_of
from fitwright.operators.frames import (
    complete_numeric,
    with_columns_no_pushdown,
    ensure_min_partitions,
)
from fitwright.operators.prepare.discretize import label_by_quantile
from fitwright.sources.csv import split_csv_lines
from fitwright.sources.tables import load_table
from fitwright.sources.vectors import VectorDimensions, parse_labelled_vectors

HAPPINESS_TOTALS = ("happiness_rank", "happiness_score", "score_low", "score_high")
HAPPINESS_MEASURES = (
    "economy",
    "family_support",
    "life_expectancy",
    "freedom",
    "trust",
    "generosity",
    "dystopia_residual",
)
LISTING_FEATURES = (
    "accommodates",
    "bathrooms",
    "bedrooms",
    "beds",
    "minimum_nights",
    "review_count",
    "review_scores_rating",
)
TRIP_SPEEDS = ("max_speed", "avg_speed", "avg_moving_speed")
TRIP_MEASURES = ("distance_km", *TRIP_SPEEDS, "total_time", "moving_time")
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")
GAME_SALES = ("na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales")
GAME_NUMERIC_COLUMNS = (*GAME_SALES, "critic_score", "critic_count", "user_count")
ACCOUNT_NUMERIC_COLUMNS = (
    "income",
    "credit_limit",
    "rating",
    "cards",
    "age",
    "education",
)
ACCOUNT_CATEGORICAL_COLUMNS = ("gender", "married", "ethnicity")
AD_CATEGORICAL_COLUMNS = ("mark", "car_model", "fuel")
AD_BIN_COUNTS = {"build_year": 5, "mileage": 5, "vol_engine": 3}
MEDAL_FIELDS = ("team", "gold", "silver", "bronze")
SAMPLE_WIDTHS = {
    "tumour": VectorDimensions(30, 1),
    "diabetes": VectorDimensions(8, 1),
    "glass": VectorDimensions(9, 7),
    "wine": VectorDimensions(13, 3),
}

# Models that must avoid temporal leakage train only on ads posted before this timestamp.
HISTORY_CUTOFF = datetime(2022, 1, 1)
LOW_CONGESTION_THRESHOLD = 0.61
# Cars priced above this quantile are labelled as high-priced.
HIGH_PRICE_QUANTILE = 0.85


def is_before_cutoff() -> Column:
    """Return whether an ad was posted before `HISTORY_CUTOFF`, or null if `posted_at` is null."""
    return col("posted_at") < lit(HISTORY_CUTOFF.isoformat()).cast("timestamp_ntz")


def load_ads_with_high_price_label(
    spark: SparkSession, data_dir: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Load ads with a price and numeric `required_cols`, labelling the top 15% as `high_price`."""
    ads = load_table(spark, data_dir, "car_ads").where("price IS NOT NULL")
    return label_by_quantile(
        complete_numeric(ads, required_cols),
        "high_price",
        "price",
        ">",
        HIGH_PRICE_QUANTILE,
    )


def load_main_country_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load wine reviews from the three main countries, including rows with missing values."""
    return load_table(spark, data_dir, "wine_reviews").where(
        col("country").isin("Argentina", "France", "Italy")
    )


def load_wines_with_cheap_label(
    spark: SparkSession, data_dir: str, fraction: float
) -> DataFrame:
    """Load priced wines from the three main countries, labelling the cheapest `fraction` as `actual`."""
    return label_by_quantile(
        complete_numeric(load_main_country_wines(spark, data_dir), ["price"]),
        "actual",
        "price",
        "<=",
        fraction,
    )


def load_non_student_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the credit accounts explicitly marked as non-student."""
    return load_table(spark, data_dir, "credit_accounts").where("student = 'No'")


def filter_main_consoles(games: DataFrame) -> DataFrame:
    """Filter games to the three main consoles, keeping rows with missing values."""
    return games.where(col("platform").isin("PS2", "PS3", "PS4"))


def load_scored_console_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the games on the three main consoles that have a numeric user score."""
    return complete_numeric(
        filter_main_consoles(load_table(spark, data_dir, "video_games")), ["user_score"]
    )


def load_well_equipped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rated listings with more than 11 amenities and a valid price, parsed as a number."""
    rated_listings = load_table(spark, data_dir, "listings").where(
        "review_scores_rating IS NOT NULL"
    )
    parsed_cols = {
        "n_amenities": size(split_tokens("amenities")),
        "price": clean_amount("price"),
    }
    return with_columns_no_pushdown(rated_listings, parsed_cols).where(
        "n_amenities > 11 AND price IS NOT NULL"
    )


def is_toll_road_suitable(
    congestion_limit: float | None = LOW_CONGESTION_THRESHOLD,
) -> Column:
    """Return whether a commute had low congestion and no remarks, or null if congestion is missing."""
    congestion = finite("congestion")
    has_no_remarks = coalesce("remarks", lit("")) == ""
    return when(
        congestion.isNotNull(), (congestion < congestion_limit) & has_no_remarks
    )


def load_medal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the medal CSV lines, skipping headers, and split them into string fields."""
    lines = load_table(spark, data_dir, "medal_lines").where("line_no > 1")
    return split_csv_lines(lines, "raw_line", MEDAL_FIELDS)


def load_parsed_samples(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Load and parse all lines of a laboratory dataset using its expected vector dimensions."""
    lines = load_table(spark, data_dir, "sample_lines").where(col("dataset") == dataset)
    return parse_labelled_vectors(
        ensure_min_partitions(lines), "raw_line", SAMPLE_WIDTHS[dataset]
    )


def load_valid_samples(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Load a dataset's valid samples as `line_id`, `inputs`, `targets` and the `actual` class."""
    valid_df = load_parsed_samples(spark, data_dir, dataset).where("is_valid")
    return valid_df.select(
        "line_id", "inputs", "targets", class_of("targets").alias("actual")
    )
