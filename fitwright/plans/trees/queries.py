"""Decision tree queries for high-priced cars and cheap wines: split ranking, fitting, pruning and tuning."""

from pyspark.sql import DataFrame, SparkSession

from fitwright.models.tree.fitting import CP_GRID, tree_fit, tree_tune
from fitwright.models.tree.nodes import GrowthLimits
from fitwright.models.tree.ranking import rank_splits
from fitwright.operators.frames import coerce_numeric, complete_numeric
from fitwright.operators.prepare.discretize import label_by_quantile
from fitwright.operators.prepare.impute import FillText
from fitwright.operators.prepare.recipe import Recipe
from fitwright.operators.splits import assign_folds
from fitwright.plans.datasets import (
    AD_CATEGORICAL_COLUMNS,
    load_ads_with_high_price_label,
)
from fitwright.sources.outputs import JobOutput
from fitwright.sources.tables import load_table

FEATURES = ("build_year", "mileage", "vol_engine")
ORIGIN_COLUMNS = ("country", "province", "variety")
_CP_STEP_COLUMNS = ("int(round(cp * 1000)) AS cp_step", "*")


def tree_split_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric and categorical features by their best single split."""
    ads = load_ads_with_high_price_label(spark, data_dir)
    return rank_splits(
        ads,
        "high_price",
        ["build_year", "mileage"],
        [*AD_CATEGORICAL_COLUMNS, "province"],
    )


def tree_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree's nodes at the default complexity parameter, with their splits, classes and proportions."""
    tree = tree_fit(
        load_ads_with_high_price_label(spark, data_dir, FEATURES),
        "high_price",
        FEATURES,
    )
    return tree.node_table(spark).drop(
        "condition", "class_shares", "surrogates", "left_texts", "right_texts"
    )


def tree_surrogate_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each priced ad's leaf and predicted class, routing missing values by surrogate splits.

    No ad is dropped or imputed. Writes the `tree` with each split's surrogates, and saves the `model`.
    """
    ads = load_ads_with_high_price_label(spark, data_dir).selectExpr(
        "ad_id", "high_price AS actual", *FEATURES
    )
    with JobOutput(spark, "tree_surrogate_routing", output_dir) as output:
        features_df = output.write("features", coerce_numeric(ads, FEATURES))
        tree = tree_fit(features_df, "actual", FEATURES, surrogates=True)
        output.report("tree", tree.node_table, spark)
        output.save("model", tree)
    return features_df.select(
        "ad_id",
        "actual",
        tree.leaf_number().alias("leaf"),
        tree.prediction().alias("predicted"),
    )


def tree_category_surrogates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each priced wine's decision path and predicted class in a tree for the cheapest 30%.

    Missing values are routed by surrogate splits: a wine with no province, for example, follows the majority
    branch for its country or variety. Writes the `tree` with each split's surrogates and the category levels
    on each side, and saves the `recipe` and `model`.
    """
    priced_df = complete_numeric(load_table(spark, data_dir, "wine_reviews"), ["price"])
    wines = label_by_quantile(priced_df, "actual", "price", "<=", 0.3).select(
        "review_id", "actual", "points", *ORIGIN_COLUMNS
    )
    empty_to_null = Recipe([FillText(dict.fromkeys(ORIGIN_COLUMNS), placeholders=[""])])
    with JobOutput(spark, "tree_category_surrogates", output_dir) as output:
        features_df = output.write("features", empty_to_null.apply(wines))
        tree = tree_fit(
            features_df,
            "actual",
            ["points"],
            ORIGIN_COLUMNS,
            limits=GrowthLimits(part_equal_levels=False),
            surrogates=True,
        )
        output.report("tree", tree.node_table, spark)
        output.save("recipe", empty_to_null)
        output.save("model", tree)
    return features_df.select(
        "review_id",
        "actual",
        tree.path().alias("path"),
        tree.prediction().alias("predicted"),
    )


def tree_pruning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree size and training errors at each value of the complexity parameter."""
    ads = load_ads_with_high_price_label(spark, data_dir, FEATURES)
    tree = tree_fit(ads, "high_price", FEATURES, cp=min(CP_GRID))
    return tree.pruning_table(spark, CP_GRID).selectExpr(*_CP_STEP_COLUMNS)


def tree_tuning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-fold cross-validation accuracy at each of 50 values of the complexity parameter."""
    folds_df = assign_folds(
        load_ads_with_high_price_label(spark, data_dir, FEATURES), "high_price", "ad_id"
    )
    _, tuning_curve = tree_tune(folds_df, "high_price", FEATURES)
    return tuning_curve.to_table(spark, "cp double").selectExpr(*_CP_STEP_COLUMNS)
