"""Queries that run individual clustering steps."""

from pyspark.sql import DataFrame, SparkSession

from fitwright.models.centroids import compute_group_centres, assign_nearest_centre
from fitwright.models.kmeans import (
    elbow_table,
    grouping_quality,
    kmeans_fit,
    kmeans_from,
)
from fitwright.operators.frames import complete_numeric
from fitwright.operators.prepare.scale import Scale
from fitwright.operators.quantiles import QUARTILES, compute_quantiles
from fitwright.plans.datasets import HAPPINESS_MEASURES
from fitwright.sources.tables import load_table

HAS_REGION_FILTER = "edition = 2016 AND world_region != ''"


def kmeans_given_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the credit accounts with k-means, initializing the centres at the feature quartiles.

    Initialization is deterministic, so the segments are exactly reproducible.
    """
    features = ["income", "credit_limit", "age", "balance"]
    accounts = complete_numeric(
        load_table(spark, data_dir, "credit_accounts"), features
    )
    scaled = Scale.unit_range(accounts, features).apply(accounts)
    quantiles = compute_quantiles(scaled, features, QUARTILES)
    initial_centres = [
        [quantiles[name][probability] for name in features] for probability in QUARTILES
    ]
    return kmeans_from(scaled, features, initial_centres).to_table(spark)


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the places for k from 2 to 8 and select the k that improves most over k - 1."""
    places = complete_numeric(
        load_table(spark, data_dir, "happiness_scores"), HAPPINESS_MEASURES
    )
    scaled = Scale.unit_range(places, HAPPINESS_MEASURES).apply(places)
    return elbow_table(spark, kmeans_fit(scaled, HAPPINESS_MEASURES, "row_id"))


def nearest_centre_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 2017 place to the nearest 2016 region centroid, as the 2017 data has no regions."""
    places = load_table(spark, data_dir, "happiness_scores")
    centres = compute_group_centres(
        places.where(HAS_REGION_FILTER), "world_region", HAPPINESS_MEASURES
    )
    places_2017 = places.where("edition = 2017")
    assigned = assign_nearest_centre(
        places_2017, centres, "world_region", HAPPINESS_MEASURES, "row_id"
    )
    return assigned.withColumnRenamed("nearest", "nearest_region")


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the world regions as clusters of the 2016 places: sizes, centres and sums of squares."""
    places = load_table(spark, data_dir, "happiness_scores").where(HAS_REGION_FILTER)
    return grouping_quality(places, "world_region", HAPPINESS_MEASURES)
