"""Standalone queries for nearest-neighbour search and tuning k."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitwright.models.knn import knn_cross_predict, knn_tuning
from fitwright.operators.neighbours.joins import find_approximate_neighbours, knn_join
from fitwright.operators.prepare.scale import scale_max_abs
from fitwright.operators.splits import assign_folds
from fitwright.plans.datasets import (
    SAMPLE_WIDTHS,
    load_non_student_accounts,
    load_valid_samples,
)
from fitwright.sources.scratch import checkpoint
from fitwright.sources.tables import load_table

NUM_NEIGHBOURS = 19


def nearest_neighbour_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact 19 nearest non-student accounts for each student account, including ties."""
    students_df = load_table(spark, data_dir, "credit_accounts").where(
        "student = 'Yes'"
    )
    feature_cols = ["credit_limit", "rating", "cards", "age", "education"]
    return knn_join(
        students_df,
        load_non_student_accounts(spark, data_dir),
        feature_cols,
        "account_id",
        NUM_NEIGHBOURS,
    )


def approx_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 19 approximate nearest neighbours for each tumour sample, using its 30 scaled features."""
    samples_df = checkpoint(
        load_valid_samples(spark, data_dir, "tumour").select("line_id", "inputs")
    )
    return find_approximate_neighbours(
        scale_max_abs(samples_df, ["inputs"]), "inputs", "line_id", NUM_NEIGHBOURS
    )


def knn_tuning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-fold cross-validated k-NN accuracy on glass types, for odd k from 3 to 25."""
    feature_exprs = {
        f"x{i}": col("inputs")[i] for i in range(SAMPLE_WIDTHS["glass"].inputs)
    }
    samples_df = load_valid_samples(spark, data_dir, "glass").withColumns(feature_exprs)
    folds_df = assign_folds(
        checkpoint(samples_df.drop("inputs", "targets")), "actual", "line_id"
    )
    votes_df = knn_cross_predict(folds_df, list(feature_exprs), "actual")
    return knn_tuning(votes_df, "actual").to_table(spark, "k int")
