"""Read named input tables and build small DataFrames from driver-side values."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitwright.sources.csv import read_csv_with_schema
from fitwright.sources.files import exists
from fitwright.sources.scratch import new_scratch_path

# Explicit schemas avoid a schema inference job on each read and are required for streaming reads.
SCHEMAS = {
    "car_ads": """
        ad_id bigint, posted_at timestamp_ntz, mark string, car_model string,
        generation_name string, build_year int, mileage int, vol_engine string, fuel string,
        city string, province string, price int""",
    "wine_reviews": """
        review_id bigint, country string, description string, designation string, points int,
        price double, province string, wine_region string, title string, variety string,
        winery string""",
    "listings": """
        listing_id bigint, title string, property_type string, amenities string,
        accommodates int, bathrooms double, bedrooms int, beds int, minimum_nights int,
        review_count int, review_scores_rating int, price string""",
    "apps": """
        app_id bigint, app_name string, category string, rating double, reviews bigint,
        app_size string, installs bigint, pay_type string, price string, content_rating string,
        genres string, last_updated string, current_ver string, os_ver string""",
    "video_games": """
        game_id bigint, title string, platform string, release_year string, genre string,
        publisher string, na_sales double, eu_sales double, jp_sales double, other_sales double,
        global_sales double, critic_score int, critic_count int, user_score string,
        user_count int, developer string, age_rating string""",
    "credit_accounts": """
        account_id bigint, income double, credit_limit int, rating int, cards int, age int,
        education int, gender string, student string, married string, ethnicity string,
        balance int""",
    "happiness_scores": """
        row_id bigint, edition int, place string, world_region string, happiness_rank int,
        happiness_score double, score_low double, score_high double, economy double,
        family_support double, life_expectancy double, freedom double, trust double,
        generosity double, dystopia_residual double""",
    "trips": """
        trip_id bigint, trip_date string, start_time string, day_of_week string, going_to string,
        distance_km double, max_speed double, avg_speed double, avg_moving_speed double,
        fuel_economy string, total_time double, moving_time double, congestion double,
        remarks string""",
    "trip_readings": "trip_id bigint, engine_temp double",
    "medal_lines": "line_id bigint, file_name string, line_no int, raw_line string",
    "sample_lines": "line_id bigint, dataset string, raw_line string",
    "policy_requests": """
        request_id bigint, policy_id bigint, applicant_id bigint, requested_at timestamp_ntz,
        engine_power int, previous_grade int, accidents int, new_vehicle boolean""",
    "advice_requests": """
        request_id bigint, applicant_id bigint, requested_at timestamp_ntz, kind string,
        roof struct<leaks: array<string>, missing_tiles: int, area: double, sagging: boolean,
                    tree: boolean, rusty_gutters: boolean>,
        aircon struct<area: int, several_rooms: boolean, can_install: boolean,
                      usage_level: string, low_temperature: boolean>,
        rental struct<has_licence: boolean, age: int, licence_years: double>""",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, falling back to `<name>.csv`. Either may be a directory of files.

    Jobs scan their input many times, so CSV is converted to Parquet once, in the scratch directory.
    """
    stem = f"{data_dir}/{name}"
    if name not in SCHEMAS:
        return spark.read.parquet(f"{stem}.parquet")
    path = f"{stem}.parquet"
    if exists(spark, f"{stem}.csv") and not exists(spark, path):
        path = new_scratch_path(spark, name)
        load_csv_table(spark, f"{stem}.csv", name).write.parquet(path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_csv_table(
    spark: SparkSession, path: str, name: str, multiline: bool | None = None
) -> DataFrame:
    """Read the named table from CSV files with headers, splitting large files. See `read_csv_with_schema`."""
    return read_csv_with_schema(spark, path, SCHEMAS[name], multiline)


def stream_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, via Arrow so that reading it starts no Python workers."""
    struct = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
