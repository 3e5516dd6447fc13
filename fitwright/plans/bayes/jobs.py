"""End-to-end naive Bayes jobs that tune the decision threshold on the ROC curve.

The positive class is a minority, so the default threshold of 0.5 gives many false negatives. Each job
returns every row with its `actual` class, `in_train`, its `posterior`, the prediction at 0.5 as
`predicted`, and the prediction at the tuned `threshold` as `predicted_tuned`. It writes:

- input profile: `missing_values` and `distinct_counts` before any cleaning, and `normality`
- model: `features`, `bins`, `priors`, `likelihoods`, and the saved `recipe` and `model`
- evaluation: `scores`, `roc_curve`, `roc_corners`, `auc`, `test_confusion`, `test_metrics`
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitwright.models.bayes import NaiveBayes
from fitwright.operators.frames import coerce_numeric, complete_numeric
from fitwright.operators.normality import shape_normality
from fitwright.operators.prepare.discretize import Bins, get_bin_probabilities
from fitwright.operators.prepare.impute import FillNumbers
from fitwright.operators.prepare.recipe import Recipe
from fitwright.operators.quantiles import Quantiles, compute_quantiles
from fitwright.operators.roc import area_under, find_best_thresholds, compute_roc_curve
from fitwright.operators.splits import split_stratified
from fitwright.plans.datasets import (
    AD_BIN_COUNTS,
    AD_CATEGORICAL_COLUMNS,
    HIGH_PRICE_QUANTILE,
    TRIP_MEASURES,
    load_main_country_wines,
    is_toll_road_suitable,
)
from fitwright.plans.reports import report_classifiers, report_input_profile
from fitwright.sources.outputs import JobOutput
from fitwright.sources.tables import load_table

DEFAULT_THRESHOLD = 0.5


def wine_price_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whether a wine is in the lowest price quartile from its origin and binned points."""
    wines = load_main_country_wines(spark, data_dir)
    categorical_cols = ["country", "province"]
    bin_counts = {"points": 5}
    with JobOutput(spark, "wine_price_bayes", output_dir) as output:
        report_input_profile(output, wines)
        priced_wines = complete_numeric(wines, ["price"])
        output.report("normality", shape_normality, priced_wines, ["points"])
        quantiles = compute_quantiles(
            priced_wines, ["price", "points"], {0.25, *get_bin_probabilities(5)}
        )
        labelled = priced_wines.withColumn(
            "actual", col("price") <= quantiles["price"][0.25]
        )
        return _train_and_score(
            output, labelled, "review_id", categorical_cols, quantiles, bin_counts
        )


def car_price_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whether a used car is in the top 15% by price from its make and binned numeric features.

    `car_ads` is the largest table, so the required columns are materialized once as the narrow `parsed` table.
    """
    ads = load_table(spark, data_dir, "car_ads")
    numeric_cols = list(AD_BIN_COUNTS)
    with JobOutput(spark, "car_price_bayes", output_dir) as output:
        report_input_profile(output, ads)
        priced_ads = ads.where("price IS NOT NULL").select(
            "ad_id", "price", *AD_CATEGORICAL_COLUMNS, *numeric_cols
        )
        parsed = output.write("parsed", coerce_numeric(priced_ads, ["vol_engine"]))
        output.report("normality", shape_normality, parsed, numeric_cols)
        probabilities = {
            HIGH_PRICE_QUANTILE,
            0.5,
            *get_bin_probabilities(*AD_BIN_COUNTS.values()),
        }
        quantiles = compute_quantiles(
            parsed, ["price", *numeric_cols], probabilities, gaps_as_median=True
        )
        labelled = parsed.withColumn(
            "actual", col("price") > quantiles["price"][HIGH_PRICE_QUANTILE]
        )
        return _train_and_score(
            output,
            labelled,
            "ad_id",
            AD_CATEGORICAL_COLUMNS,
            quantiles,
            AD_BIN_COUNTS,
            fill_gaps=True,
        )


def trip_route_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whether a commute suits the toll road, modelling each numeric feature by its distribution.

    Features whose skewness and kurtosis over all trips are close to those of a normal distribution stay
    continuous and use a Gaussian likelihood; the others are binned. Engine temperature is joined from the
    on-board readings, and trips without it are scored on their remaining features.
    """
    trips, readings = (
        load_table(spark, data_dir, name) for name in ("trips", "trip_readings")
    )
    numeric_cols = [*TRIP_MEASURES, "engine_temp"]
    labelled_trips = trips.withColumn("actual", is_toll_road_suitable()).where(
        "actual IS NOT NULL"
    )
    joined = labelled_trips.join(readings.hint("merge"), "trip_id", "left").select(
        "trip_id", "actual", "going_to", *numeric_cols
    )
    with JobOutput(spark, "trip_route_bayes", output_dir) as output:
        report_input_profile(output, trips)
        labelled = output.write("parsed", joined)
        normality = output.write("normality", shape_normality(labelled, numeric_cols))
        gaussian_cols = sorted(
            row.column_name for row in normality.where("is_normal").collect()
        )
        bin_counts = {name: 5 for name in numeric_cols if name not in gaussian_cols}
        quantiles = compute_quantiles(
            labelled, list(bin_counts), get_bin_probabilities(5)
        )
        return _train_and_score(
            output,
            labelled,
            "trip_id",
            ["going_to"],
            quantiles,
            bin_counts,
            gaussian_cols,
        )


def _train_and_score(
    output: JobOutput,
    labelled: DataFrame,
    key: str,
    categorical_cols: Sequence[str],
    quantiles: Quantiles,
    bin_counts: Mapping[str, int],
    gaussian_cols: Sequence[str] = (),
    fill_gaps: bool = False,
) -> DataFrame:
    """Bin numeric features, fit on a stratified 80% split, and tune the threshold on the other 20%."""
    binned_cols = list(bin_counts)
    input_df = labelled.select(
        key, "actual", *categorical_cols, *binned_cols, *gaussian_cols
    )
    bins = Bins.equal_frequency(quantiles, bin_counts)
    recipe = Recipe(
        [FillNumbers.medians(quantiles, binned_cols), bins] if fill_gaps else [bins]
    )
    output.save("recipe", recipe)
    prepared = output.write(
        "features", split_stratified(recipe.apply(input_df), "actual", key)
    )
    output.report("bins", bins.sizes, prepared)

    model = NaiveBayes.fit(
        prepared.where("in_train"),
        "actual",
        [*categorical_cols, *binned_cols],
        gaussian_cols,
    )
    output.save("model", model)
    output.report("priors", model.prior_table)
    output.report("likelihoods", model.likelihood_table)
    if gaussian_cols:
        output.report("normal_densities", model.normal_table)
    scored = output.write(
        "scores",
        model.score(prepared).drop(*categorical_cols, *binned_cols, *gaussian_cols),
    )

    curve = output.write(
        "roc_curve",
        compute_roc_curve(scored.where("NOT in_train"), "actual", "posterior"),
    )
    output.report("roc_corners", curve.where("is_corner"))
    output.report("auc", area_under, curve)
    best = find_best_thresholds(curve).first()
    threshold = lit(best.threshold if best else DEFAULT_THRESHOLD)
    tuned_cols = {
        "threshold": threshold,
        "predicted_tuned": col("posterior") >= threshold,
    }
    result = scored.withColumns(tuned_cols)
    prediction_cols = {"default": "predicted", "tuned": "predicted_tuned"}
    report_classifiers(output, result.where("NOT in_train"), prediction_cols)
    return result
