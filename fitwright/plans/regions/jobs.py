"""A multiclass decision tree with one-vs-rest evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, count, expr, inline, lit

from fitwright.models.tree.fitting import tree_fit
from fitwright.operators.frames import complete_numeric
from fitwright.operators.joins import attach
from fitwright.operators.metrics import accuracy, confusion_counts
from fitwright.operators.profile import frequencies
from fitwright.operators.roc import area_under, compute_roc_curve
from fitwright.operators.splits import split_stratified
from fitwright.plans.datasets import HAPPINESS_MEASURES
from fitwright.sources.outputs import JobOutput
from fitwright.sources.tables import load_table


def survey_region_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a decision tree on the seven measures and predict the world region of labelled and unlabelled rows.

    Returns each row's `actual` region, `in_train`, the `predicted` region with its `probability`, and
    `region_auc`, the one-vs-rest AUC of the row's actual region on the test set.
    Writes `features`, `class_shares`, the `tree`, the saved `model`, `test_confusion`, `test_metrics`,
    and `roc_curves`, which has one curve per region with that region as the `positive` class.
    """
    happiness_df = complete_numeric(
        load_table(spark, data_dir, "happiness_scores"), HAPPINESS_MEASURES
    )
    labelled_df = happiness_df.selectExpr(
        "row_id", "nullif(world_region, '') AS actual", *HAPPINESS_MEASURES
    )
    with JobOutput(spark, "survey_region_tree", output_dir) as output:
        split_df = split_stratified(labelled_df, "actual", "row_id")
        features_df = output.write(
            "features",
            split_df.withColumn("in_train", expr("in_train AND actual IS NOT NULL")),
        )
        output.report("class_shares", frequencies, features_df, ["actual"])
        tree = tree_fit(features_df.where("in_train"), "actual", HAPPINESS_MEASURES)
        output.report("tree", tree.node_table(spark).drop("positive_share"))
        output.save("model", tree)

        scored_df = features_df.withColumns(
            {"predicted": tree.prediction(), "shares": tree.probabilities()}
        )
        test_df = scored_df.where("actual IS NOT NULL AND NOT in_train")
        output.report(
            "test_confusion",
            confusion_counts,
            test_df,
            "actual",
            "predicted",
            tree.classes,
        )
        output.report(
            "test_metrics",
            test_df.agg(count("*"), accuracy("actual", "predicted")).toDF(
                "n", "accuracy"
            ),
        )
        class_probabilities = inline(
            arrays_zip(lit(tree.classes).cast("array<string>"), "shares")
        )
        class_scores_df = test_df.select("actual", class_probabilities).toDF(
            "actual", "positive", "share"
        )
        roc_df = output.write(
            "roc_curves",
            compute_roc_curve(
                class_scores_df, "actual", "share", ["positive"], col("positive")
            ),
        )

    predictions_df = scored_df.selectExpr(
        "row_id", "actual", "in_train", "predicted", "array_max(shares) AS probability"
    )
    return attach(
        predictions_df,
        area_under(roc_df, ["positive"]).toDF("actual", "region_auc"),
        ["actual"],
    )
