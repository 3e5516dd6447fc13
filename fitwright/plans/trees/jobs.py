"""Jobs that train a default decision tree and a tree pruned by cross-validation from a raw table.

Each job returns every row with its `actual` class, its `fold` (0 for test rows), the selected
complexity parameter `cp` and the predictions. It writes:

- input profile: `missing_values`, `class_shares`, and `distinct_counts` or `levels`
- model: `features`, `tuning`, `default_tree`, `tuned_tree`, and the saved `recipe` and tuned `model`
- evaluation: `predictions`, `test_confusion`, `test_metrics`
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitwright.models.tree.fitting import DEFAULT_CP, tree_tune
from fitwright.operators.frames import replace_where
from fitwright.operators.normality import shape_normality
from fitwright.operators.prepare.encode import levels
from fitwright.operators.prepare.impute import FillNumbers, FillText
from fitwright.operators.prepare.recipe import Recipe
from fitwright.operators.profile import frequencies
from fitwright.operators.quantiles import compute_quantiles
from fitwright.operators.splits import TRAIN_FRACTION, assign_folds
from fitwright.plans.datasets import (
    TRIP_MEASURES,
    WEEKDAYS,
    load_wines_with_cheap_label,
    load_main_country_wines,
    is_toll_road_suitable,
)
from fitwright.plans.reports import report_classifiers, report_input_profile
from fitwright.sources.outputs import JobOutput
from fitwright.sources.tables import load_table

# Prices above this are outliers: joke apps or data errors.
MAX_APP_PRICE = 350


def trip_route_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whether the toll road is suitable for a commute, using the default and tuned trees."""
    trips = load_table(spark, data_dir, "trips")
    with JobOutput(spark, "trip_route_tree", output_dir) as output:
        report_input_profile(output, trips)
        labeled_df = (
            trips.withColumn("actual", is_toll_road_suitable())
            .where("actual IS NOT NULL")
            .transform(
                replace_where, "day_of_week", ~col("day_of_week").isin(*WEEKDAYS), None
            )
        )
        fuel_imputer = FillNumbers.medians(
            compute_quantiles(labeled_df, ["fuel_economy"], [0.5]), ["fuel_economy"]
        )
        recipe = Recipe(
            [FillText({"going_to": "Work"}, placeholders=[""]), fuel_imputer]
        )
        numeric_cols = ["fuel_economy", *TRIP_MEASURES]
        categorical_cols = ["day_of_week", "going_to"]
        return _compare_trees(
            output, labeled_df, recipe, "trip_id", numeric_cols, categorical_cols
        )


def app_reviews_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which apps are in the top quartile by review count, using the tuned tree."""
    apps = load_table(spark, data_dir, "apps")
    categorical_cols = ["pay_type", "content_rating"]
    with JobOutput(spark, "app_reviews_tree", output_dir) as output:
        report_input_profile(output, apps, distinct_counts=False)
        output.report("normality", shape_normality, apps, ["price", "rating"])
        output.report("levels", levels, apps, categorical_cols)
        quantiles = compute_quantiles(apps, ["reviews", "price"], [0.5, 0.75])
        labeled_df = (
            apps.withColumn("actual", col("reviews") > quantiles["reviews"][0.75])
            .transform(FillNumbers.medians(quantiles, ["price"]).apply)
            .where(col("reviews").isNotNull() & (col("price") <= MAX_APP_PRICE))
        )
        recipe = Recipe(
            [
                FillNumbers.medians(
                    compute_quantiles(labeled_df, ["rating"], [0.5]), ["rating"]
                )
            ]
        )
        scored_df = _compare_trees(
            output,
            labeled_df,
            recipe,
            "app_id",
            ["rating", "installs"],
            categorical_cols,
        )
    return scored_df.drop("predicted_default").withColumnRenamed(
        "predicted_tuned", "predicted"
    )


def wine_price_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the cheapest 30% of wines from origin and points, using the default and tuned trees."""
    with JobOutput(spark, "wine_price_tree", output_dir) as output:
        report_input_profile(output, load_main_country_wines(spark, data_dir))
        wines = load_wines_with_cheap_label(spark, data_dir, 0.3)
        return _compare_trees(
            output, wines, Recipe([]), "review_id", ["points"], ["country", "province"]
        )


def _compare_trees(
    output: JobOutput,
    labeled_df: DataFrame,
    recipe: Recipe,
    id_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Split the data, tune `cp` by cross-validation, and score every row with the default and tuned trees."""
    spark = output.spark
    output.save("recipe", recipe)
    prepared_df = recipe.apply(labeled_df).select(
        id_col, "actual", *numeric_cols, *categorical_cols
    )
    features_df = output.write(
        "features",
        assign_folds(prepared_df, "actual", id_col, train_share=TRAIN_FRACTION),
    )
    output.report("class_shares", frequencies, features_df, ["actual"])

    full_tree, tuning_curve = tree_tune(
        features_df, "actual", numeric_cols, categorical_cols
    )
    output.report("tuning", tuning_curve.to_table, spark, "cp double")
    trees = {
        "default": full_tree.pruned(DEFAULT_CP),
        "tuned": full_tree.pruned(tuning_curve.best),
    }
    for name, tree in trees.items():
        output.report(f"{name}_tree", tree.node_table, spark)
    output.save("model", trees["tuned"])

    predictions = (
        tree.prediction().alias(f"predicted_{name}") for name, tree in trees.items()
    )
    scored_df = features_df.select(
        id_col, "actual", "fold", lit(tuning_curve.best).alias("cp"), *predictions
    )
    result = output.write("predictions", scored_df)
    report_classifiers(
        output, result.where("fold = 0"), {name: f"predicted_{name}" for name in trees}
    )
    return result
