"""Queries for naive Bayes likelihood tables and posterior probabilities."""

from pyspark.sql import DataFrame, SparkSession

from fitwright.models.bayes import NaiveBayes
from fitwright.plans.datasets import (
    AD_CATEGORICAL_COLUMNS,
    load_ads_with_high_price_label,
    is_toll_road_suitable,
)
from fitwright.sources.tables import load_table


def bayes_likelihood_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likelihood of each make, model and fuel type, conditional on `high_price`."""
    model = NaiveBayes.fit(
        load_ads_with_high_price_label(spark, data_dir),
        "high_price",
        AD_CATEGORICAL_COLUMNS,
    )
    return model.likelihood_table().withColumnRenamed("label", "high_price")


def gaussian_bayes_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commute's posterior of suiting the toll road, given direction, distance and speeds."""
    trips = load_table(spark, data_dir, "trips").withColumn(
        "actual", is_toll_road_suitable()
    )
    numeric_cols = ["distance_km", "max_speed", "avg_moving_speed"]
    model = NaiveBayes.fit(trips, "actual", ["going_to"], numeric_cols)
    return model.score(trips).select("trip_id", "posterior", "predicted")
