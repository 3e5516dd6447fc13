"""End-to-end k-NN classification jobs, with k selected by cross-validation.

The features have outliers and are not normally distributed, so they are scaled by median and IQR.
Jobs that tune k return every row with its `actual` class, its `fold` (0 for test rows), the selected
`k`, and `predicted` for the test rows. They write these outputs:

- input profile: `missing_values` before any cleaning, the `parsed` columns, `outliers`, `normality`
- model: `features`, the saved `recipe` and `model`, per-row `votes` for each k, `tuning`
- evaluation: `predictions`, `test_confusion`, `test_metrics`
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fitwright.functions.numbers import finite
from fitwright.models.knn import (
    K_GRID,
    NeighbourClassifier,
    knn_cross_predict,
    knn_tuning,
)
from fitwright.operators.frames import coerce_numeric, complete_numeric
from fitwright.operators.normality import shape_normality
from fitwright.operators.outliers import BOX_PLOT_QUANTILES, box_stats
from fitwright.operators.prepare.impute import FillNumbers
from fitwright.operators.prepare.recipe import Recipe, Step
from fitwright.operators.prepare.scale import Scale
from fitwright.operators.quantiles import QUARTILES, Quantiles, compute_quantiles
from fitwright.operators.splits import TRAIN_FRACTION, assign_folds
from fitwright.plans.datasets import (
    LISTING_FEATURES,
    TRIP_MEASURES,
    load_well_equipped_listings,
    is_toll_road_suitable,
)
from fitwright.plans.neighbours.commutes import CommuteClassifier, build_encoding_steps
from fitwright.plans.reports import report_classifiers, report_input_profile
from fitwright.sources.outputs import JobOutput
from fitwright.sources.tables import load_table

# Compute these quantiles once and reuse them for imputation, scaling and box plots.
_QUANTILE_SPECS = (*QUARTILES, *BOX_PLOT_QUANTILES)
_TRAINING_YEAR = "2021"


def trip_route_knn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict toll road suitability from a commute's direction and measurements.

    A commute is labelled suitable if its congestion is in the lowest 60% and it has no remarks.
    """
    with JobOutput(spark, "trip_route_knn", output_dir) as output:
        return _classify_trips(
            output, load_table(spark, data_dir, "trips"), ["going_to"]
        )


def trip_weekday_knn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like `trip_route_knn` on the same split, with the day of the week as an additional feature.

    Monday to Friday are encoded as 1 to 5, and any other day is imputed with the median code.
    """
    trips_df = load_table(spark, data_dir, "trips")
    with JobOutput(spark, "trip_weekday_knn", output_dir) as output:
        return _classify_trips(output, trips_df, ["going_to", "day_of_week"])


def listing_price_knn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which well-equipped listings are priced above the median.

    `bedrooms` is not scaled, since most listings have one bedroom and the IQR is often zero.
    """
    numeric_cols = ["price", *LISTING_FEATURES]
    with JobOutput(spark, "listing_price_knn", output_dir) as output:
        report_input_profile(
            output, load_table(spark, data_dir, "listings"), distinct_counts=False
        )
        listings_df = output.write(
            "parsed",
            load_well_equipped_listings(spark, data_dir).select(
                "listing_id", *numeric_cols
            ),
        )
        quantiles = compute_quantiles(
            listings_df, numeric_cols, _QUANTILE_SPECS, gaps_as_median=True
        )
        labelled_df = listings_df.withColumn(
            "actual", col("price") > quantiles["price"][0.5]
        )
        scaled_cols = [name for name in LISTING_FEATURES if name != "bedrooms"]
        return _tune_and_predict(
            output,
            labelled_df,
            "listing_id",
            quantiles,
            scaled_cols,
            unscaled=["bedrooms"],
        )


def raw_trips_saved_knn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a toll road classifier on the 2021 commutes, then save it, reload it and classify all other commutes.

    Saves the `recipe` (category codes, fill values and scaling) and the `model` (k and the training points).
    `predictions` includes each commute's neighbour count and how many neighbours are labelled suitable.
    """
    trips_df = load_table(spark, data_dir, "trips")
    is_training_row = (
        col("trip_date").startswith(_TRAINING_YEAR).eqNullSafe(True)
        & finite("congestion").isNotNull()
    )
    with JobOutput(spark, "raw_trips_saved_knn", output_dir) as output:
        CommuteClassifier.fit(trips_df.where(is_training_row)).save(
            spark, output.folder
        )
        predictions_df = CommuteClassifier.load(spark, output.folder).classify(
            trips_df.where(~is_training_row)
        )
        return output.write("predictions", predictions_df)


def _classify_trips(
    output: JobOutput, trips_df: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    report_input_profile(output, trips_df, distinct_counts=False)
    encoding_steps = build_encoding_steps(output.spark, categorical_cols)
    encoded_df = Recipe(encoding_steps).apply(
        complete_numeric(trips_df, ["congestion"])
    )
    measure_cols = [*TRIP_MEASURES, "fuel_economy"]
    numeric_cols = ["congestion", *measure_cols, *categorical_cols]
    parsed_df = output.write(
        "parsed",
        coerce_numeric(encoded_df, numeric_cols).select(
            "trip_id", "remarks", *numeric_cols
        ),
    )
    quantiles = compute_quantiles(
        parsed_df, numeric_cols, [*_QUANTILE_SPECS, 0.6], gaps_as_median=True
    )
    labelled_df = parsed_df.withColumn(
        "actual", is_toll_road_suitable(quantiles["congestion"][0.6])
    )
    return _tune_and_predict(
        output,
        labelled_df,
        "trip_id",
        quantiles,
        measure_cols,
        unscaled=categorical_cols,
        coding=encoding_steps,
    )


def _tune_and_predict(
    output: JobOutput,
    labelled_df: DataFrame,
    key_col: str,
    quantiles: Quantiles,
    scaled: Sequence[str],
    unscaled: Sequence[str],
    coding: Sequence[Step] = (),
) -> DataFrame:
    """Impute and scale the features, tune k on the training folds, and predict the test rows.

    `coding` lists the encoding steps already applied to `labelled_df`. They are prepended to the saved recipe.
    """
    columns = [*unscaled, *scaled]
    imputer = FillNumbers.medians(quantiles, columns)
    scaler = Scale.robust(quantiles, scaled)
    imputed_df = imputer.apply(labelled_df.select(key_col, "actual", *columns))
    output.report("outliers", box_stats, imputed_df, columns, found=quantiles)
    output.report("normality", shape_normality, imputed_df, columns)
    output.save("recipe", Recipe([*coding, imputer, scaler]))

    folds_df = assign_folds(imputed_df, "actual", key_col, train_share=TRAIN_FRACTION)
    features_df = output.write("features", scaler.apply(folds_df))
    feature_cols = [name for name in columns if quantiles[name][0.5] is not None]
    votes_df = output.write(
        "votes", knn_cross_predict(features_df, feature_cols, "actual").drop(*columns)
    )
    tuning_curve = knn_tuning(votes_df, "actual")
    output.report("tuning", tuning_curve.to_table, output.spark, "k int")
    output.save(
        "model",
        NeighbourClassifier.fit(
            features_df.where("fold > 0"), feature_cols, "actual", tuning_curve.best
        ),
    )

    predicted = when(
        col("fold") == 0, col("predictions")[K_GRID.index(tuning_curve.best)]
    )
    predictions_df = votes_df.withColumns(
        {"k": lit(tuning_curve.best), "predicted": predicted}
    ).drop("predictions")
    report_classifiers(output, predictions_df.where("fold = 0"), {"knn": "predicted"})
    return output.write("predictions", predictions_df)
