"""Comparison of different classifiers on the same train/test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitwright.models.bayes import NaiveBayes
from fitwright.models.knn import knn_classify
from fitwright.models.tree.fitting import tree_fit
from fitwright.operators.frames import complete_numeric
from fitwright.operators.metrics import binary_metrics, with_binary_metrics
from fitwright.operators.prepare.scale import Scale
from fitwright.operators.quantiles import QUARTILES, compute_quantiles
from fitwright.operators.splits import split_stratified
from fitwright.plans.datasets import TRIP_SPEEDS, is_toll_road_suitable
from fitwright.plans.reports import unpivot_predictions
from fitwright.sources.outputs import JobOutput
from fitwright.sources.tables import load_table, small_table

FEATURES = ("distance_km", *TRIP_SPEEDS, "total_time")
MODELS = ("knn", "tree", "bayes")


def classifier_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare k-nearest neighbours, a decision tree and naive Bayes at predicting toll road suitability.

    Writes the scaled trips to `split` and each model's test set predictions to `predictions`.
    """
    trips = complete_numeric(
        load_table(spark, data_dir, "trips"), ["congestion", *FEATURES]
    )
    labelled = trips.select(
        "trip_id", is_toll_road_suitable().alias("actual"), *FEATURES
    )
    split_df = split_stratified(labelled, "actual", "trip_id")
    scaler = Scale.robust(
        compute_quantiles(split_df.where("in_train"), FEATURES, QUARTILES), FEATURES
    )
    with JobOutput(spark, "classifier_comparison", output_dir) as output:
        scaled = output.write("split", scaler.apply(split_df))
        train = scaled.where("in_train")
        test = scaled.where("NOT in_train")
        scored = (
            knn_classify(train, test, FEATURES, "actual", k=19)
            .withColumnRenamed("predicted", "knn")
            .withColumn("tree", tree_fit(train, "actual", FEATURES).prediction())
            .transform(NaiveBayes.fit(train, "actual", numbers=FEATURES).predict)
            .withColumnRenamed("predicted", "bayes")
        )
        predictions = output.write(
            "predictions", scored.select("trip_id", "actual", *MODELS)
        )
    return _build_leaderboard(predictions, train.count())


def _build_leaderboard(predictions: DataFrame, n_train: int) -> DataFrame:
    unpivoted = unpivot_predictions(predictions, {name: name for name in MODELS})
    counts = dict.fromkeys(MODELS, (0, 0, 0, 0))
    for row in binary_metrics(
        unpivoted, "actual", "predicted", ["model_name"]
    ).collect():
        counts[row.model_name] = row.tp, row.fp, row.fn, row.tn
    n_correct = {name: tp + tn for name, (tp, _, _, tn) in counts.items()}
    counts_df = small_table(
        predictions.sparkSession,
        [
            (name, n_train, tp + fp + fn + tn, tp + fn, tp, fp, fn, tn)
            for name, (tp, fp, fn, tn) in counts.items()
        ],
        """model_name string, n_train bigint, n_test bigint, n_test_positive bigint,
           tp bigint, fp bigint, fn bigint, tn bigint""",
    )
    is_best = col("model_name") == max(MODELS, key=n_correct.get)
    return with_binary_metrics(counts_df).withColumn("is_best", is_best)
