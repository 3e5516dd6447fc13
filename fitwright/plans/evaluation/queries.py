"""Metrics for simple baselines, used as benchmarks for the fitted models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, transform

from fitwright.functions.columns import double
from fitwright.functions.vectors import argmin
from fitwright.models.centroids import class_distances
from fitwright.operators.frames import with_columns_no_pushdown, union_with_label
from fitwright.operators.metrics import (
    accuracy,
    binary_metrics,
    confusion_counts,
    half_mse,
    mean_class_accuracy,
    with_binary_metrics,
)
from fitwright.operators.prepare.discretize import label_by_quantile
from fitwright.operators.quantiles import compute_quantiles
from fitwright.operators.roc import (
    THRESHOLD_CRITERIA,
    find_best_thresholds,
    compute_roc_auc,
    compute_roc_curve,
)
from fitwright.plans.datasets import SAMPLE_WIDTHS, load_valid_samples
from fitwright.sources.tables import load_table


def _predict_nearest_centroid(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    """Return samples with squared `distances` to the class centroids and the nearest class as `predicted`."""
    samples = load_valid_samples(spark, data_dir, dataset)
    dimensions = SAMPLE_WIDTHS[dataset]
    distances = class_distances(
        samples, "inputs", dimensions.inputs, "actual", dimensions.targets
    )
    return with_columns_no_pushdown(samples, {"distances": distances}).withColumn(
        "predicted", argmin("distances")
    )


def _load_ads_with_cheap_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ads with a price and a mileage, labelling the lowest price quartile as `cheap`."""
    ads = load_table(spark, data_dir, "car_ads").where(
        "price IS NOT NULL AND mileage IS NOT NULL"
    )
    return label_by_quantile(ads, "cheap", "price", "<=", 0.25)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest-centroid confusion matrix for glass types, including zero counts."""
    predictions = _predict_nearest_centroid(spark, data_dir, "glass")
    return confusion_counts(
        predictions, "actual", "predicted", range(SAMPLE_WIDTHS["glass"].targets)
    )


def multiclass_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the nearest-centroid classifier on glass and wine with the metrics used for neural networks.

    The output for each class is 1 / (1 + squared distance).
    """

    def compute_metrics(dataset: str) -> DataFrame:
        outputs = transform("distances", lambda d: 1 / (1 + d))
        num_classes = SAMPLE_WIDTHS[dataset].targets
        return _predict_nearest_centroid(spark, data_dir, dataset).agg(
            count("*").alias("n"),
            accuracy("actual", "predicted").alias("accuracy"),
            mean_class_accuracy("actual", "predicted", num_classes).alias(
                "mean_class_accuracy"
            ),
            half_mse("targets", outputs).alias("half_mse"),
        )

    return union_with_label(
        {name: compute_metrics(name) for name in ("glass", "wine")}, "dataset"
    ).where("n > 0")


def binary_metrics_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate, per make, the baseline that the newest 15% of all cars are the most expensive 15%."""
    not_null_filter = (
        "mark IS NOT NULL AND price IS NOT NULL AND build_year IS NOT NULL"
    )
    ads = load_table(spark, data_dir, "car_ads").where(not_null_filter)
    quantiles = compute_quantiles(ads, ["price", "build_year"], [0.85])
    flagged = ads.withColumns(
        {
            name: col(name) > col_quantiles[0.85]
            for name, col_quantiles in quantiles.items()
        }
    )
    return binary_metrics(flagged, actual="price", predicted="build_year", by=["mark"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC curve for mileage as a predictor of cheap cars, with corner points flagged."""
    curve = compute_roc_curve(
        _load_ads_with_cheap_label(spark, data_dir), "cheap", "mileage"
    )
    return curve.drop("tp", "fp", "fn", "tn", "area")


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC of mileage as a predictor of cheap cars, per car model and overall."""
    ads = _load_ads_with_cheap_label(spark, data_dir)
    overall_auc = compute_roc_auc(ads, "cheap", "mileage").first().auc
    auc_by_model = compute_roc_auc(
        ads.where("car_model IS NOT NULL"), "cheap", "mileage", by=["car_model"]
    )
    return auc_by_model.withColumn("overall_auc", double(overall_auc))


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best mileage threshold for predicting cheap cars per fuel type, with its metrics."""
    ads = _load_ads_with_cheap_label(spark, data_dir).where("fuel IS NOT NULL")
    curves = compute_roc_curve(ads, "cheap", "mileage", by=["fuel"])
    return with_binary_metrics(
        find_best_thresholds(curves, by=["fuel"]).drop("criterion")
    )


def thresholds_by_criterion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best mileage threshold for cheap cars by sensitivity, specificity, both, and accuracy."""
    curve = compute_roc_curve(
        _load_ads_with_cheap_label(spark, data_dir), "cheap", "mileage"
    )
    return with_binary_metrics(
        find_best_thresholds(curve, criteria=list(THRESHOLD_CRITERIA))
    )
