"""End-to-end jobs that cluster one edition of the happiness table and profile the three clusters.

K-means is distance-based, so outliers are winsorized and all features are scaled to the same range.
Rank, score and interval only summarize the features, so they are excluded. Each job returns every
place with its preprocessed features and its `cluster`. It writes:

- input profile: `summary`, `missing_values`, `distinct_counts`, `incomplete_rows`, `parsed`, `outliers`
- model: `scaled`, `correlations`, the `elbow` table over k, and the saved `recipe` and `model`
- clusters: `clusters`, `cluster_quality`, `cluster_profile`
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from fitwright.functions.numbers import finite
from fitwright.models.kmeans import elbow_table, grouping_quality, kmeans_fit
from fitwright.operators.correlation import build_correlation_table
from fitwright.operators.frames import coerce_numeric, union_with_label
from fitwright.operators.groups import profile_groups, transpose_profile
from fitwright.operators.moments import Moments
from fitwright.operators.outliers import BOX_PLOT_QUANTILES, box_stats
from fitwright.operators.prepare.impute import FillNumbers
from fitwright.operators.prepare.recipe import Recipe
from fitwright.operators.prepare.scale import Scale
from fitwright.operators.prepare.winsorize import Clamp
from fitwright.operators.profile import rows_with_gaps, summarize
from fitwright.operators.quantiles import (
    QUARTILES,
    compute_quantiles_before_and_after_imputation,
)
from fitwright.plans.datasets import HAPPINESS_MEASURES, HAPPINESS_TOTALS
from fitwright.plans.reports import report_input_profile
from fitwright.sources.outputs import JobOutput
from fitwright.sources.tables import load_table

NUM_CLUSTERS = 3
NUMERIC_COLUMNS = (*HAPPINESS_TOTALS, *HAPPINESS_MEASURES)


def happiness_2016_clustering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group the places in the 2016 edition into three clusters using all seven measures."""
    places = load_table(spark, data_dir, "happiness_scores").where("edition = 2016")
    winsorize_limits = {"trust": (0, 0.925), "dystopia_residual": (0.05, 0.95)}
    with JobOutput(spark, "happiness_2016_clustering", output_dir) as output:
        return _cluster_places(output, places, HAPPINESS_MEASURES, winsorize_limits)


def happiness_2017_clustering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group the places in the 2017 edition with a positive `economy` value into three clusters.

    Life expectancy is excluded because it is highly correlated with `economy`.
    """
    scores_2017 = load_table(spark, data_dir, "happiness_scores").where(
        "edition = 2017"
    )
    places = scores_2017.where(finite("economy") > 0).drop("world_region")
    measures = [name for name in HAPPINESS_MEASURES if name != "life_expectancy"]
    winsorize_limits = {"family_support": (0.05, 1), "trust": (0, 0.95)}
    with JobOutput(spark, "happiness_2017_clustering", output_dir) as output:
        return _cluster_places(output, places, measures, winsorize_limits)


def _cluster_places(
    output: JobOutput,
    places: DataFrame,
    measures: Sequence[str],
    winsorize_limits: Mapping[str, tuple[float, float]],
) -> DataFrame:
    """Profile, impute, winsorize and scale the input, sweep k, then assign and profile the clusters."""
    report_input_profile(output, places)
    output.report("incomplete_rows", rows_with_gaps, places)
    parsed = output.write(
        "parsed",
        coerce_numeric(places.select("row_id", *NUMERIC_COLUMNS), NUMERIC_COLUMNS),
    )
    raw_quantiles, imputed_quantiles = compute_quantiles_before_and_after_imputation(
        parsed,
        NUMERIC_COLUMNS,
        {*QUARTILES, *BOX_PLOT_QUANTILES},
        {0.5, *chain(*winsorize_limits.values())},
    )
    output.report("summary", summarize, parsed, NUMERIC_COLUMNS, found=raw_quantiles)
    output.report("outliers", box_stats, parsed, NUMERIC_COLUMNS, found=raw_quantiles)

    cleaning_recipe = Recipe(
        [
            FillNumbers.medians(imputed_quantiles, NUMERIC_COLUMNS),
            Clamp.between(imputed_quantiles, winsorize_limits),
        ]
    )
    cleaned = cleaning_recipe.apply(parsed)
    scaler = Scale.min_max(cleaned, NUMERIC_COLUMNS)
    scaled = output.write("scaled", scaler.apply(cleaned))
    features = [name for name in measures if name in scaler.usable_columns]
    output.report(
        "correlations",
        _correlations_before_and_after_drop,
        scaled,
        scaler.usable_columns,
        features,
    )

    models_by_k = kmeans_fit(scaled, features, "row_id")
    output.save("recipe", Recipe([*cleaning_recipe.steps, scaler]))
    output.save("model", models_by_k[NUM_CLUSTERS])
    output.report("elbow", elbow_table, output.spark, models_by_k)
    clustered = output.write(
        "clusters", models_by_k[NUM_CLUSTERS].assign(scaled.select("row_id", *measures))
    )
    output.report("cluster_quality", grouping_quality, clustered, "cluster", features)
    profile = profile_groups(clustered, "cluster", measures)
    output.report(
        "cluster_profile",
        transpose_profile,
        profile,
        "cluster",
        range(1, NUM_CLUSTERS + 1),
    )
    return clustered


def _correlations_before_and_after_drop(
    scaled: DataFrame, before: Sequence[str], after: Sequence[str]
) -> DataFrame:
    moments = Moments.of(scaled, before)
    moments_by_stage = {"before": moments, "after": moments.select(after)}
    tables = {
        stage: build_correlation_table(scaled.sparkSession, stage_moments)
        for stage, stage_moments in moments_by_stage.items()
    }
    return union_with_label(tables, "stage")
