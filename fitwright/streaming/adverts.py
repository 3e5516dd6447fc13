"""Streaming jobs that score, profile and model car adverts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from fitwright.functions.columns import sum_columns
from fitwright.functions.text import PLACEHOLDERS
from fitwright.models.bayes import NaiveBayes
from fitwright.models.linear import LinearModel
from fitwright.operators.moments import Moments
from fitwright.operators.prepare.discretize import label_by_quantile
from fitwright.operators.profile import missing_profile
from fitwright.plans.datasets import AD_CATEGORICAL_COLUMNS, is_before_cutoff
from fitwright.sources.tables import small_table
from fitwright.streaming.sinks import StreamConfig

PROFILED_COLUMNS = (
    "generation_name",
    "build_year",
    "mileage",
    "vol_engine",
    "fuel",
    "province",
    "price",
)
PRICE_PREDICTORS = ("build_year", "mileage")


def fit_high_price_model(ads: DataFrame) -> NaiveBayes:
    """Fit a naive Bayes model on historical adverts to predict a top-15% price from make, fuel and year."""
    train_df = label_by_quantile(
        ads.where(is_before_cutoff()), "high_price", "price", ">", 0.85
    )
    return NaiveBayes.fit(
        train_df, "high_price", [*AD_CATEGORICAL_COLUMNS, "build_year"]
    )


def score_adverts(
    ads: DataFrame, folder: StreamConfig, model_path: str
) -> StreamingQuery:
    """Score each advert with a saved naive Bayes model and append its high-price probability."""
    model = NaiveBayes.load(folder.spark, model_path)
    return folder.append(model.score(ads).select("ad_id", "posterior", "predicted"))


def profile_adverts(ads: DataFrame, folder: StreamConfig) -> StreamingQuery:
    """Maintain monthly null and placeholder counts, writing a snapshot after each micro-batch.

    The state holds one row per month, so a late advert can always be counted in the correct month.
    """
    month = coalesce(col("posted_at").cast("string").substr(1, 7), lit("unknown"))
    counts = missing_profile(
        ads.withColumn("posted_month", month), PROFILED_COLUMNS, by=["posted_month"]
    )
    placeholder_count = sum_columns(col(f"n_{kind}") for kind in PLACEHOLDERS).alias(
        "n_placeholder"
    )
    profile = counts.select(
        "posted_month",
        "column_name",
        "n_rows",
        "n_null",
        placeholder_count,
        "missing_share",
    )

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        # Always collect the rows, even if this version was written before a restart, because
        # evaluating them is what commits the batch to the state store.
        folder.versions().write(
            batch_id, small_table(folder.spark, batch_df.collect(), batch_df.schema)
        )

    return folder.for_each_batch(profile, write_snapshot, mode="complete")


def update_price_model(ads: DataFrame, folder: StreamConfig) -> StreamingQuery:
    """Incrementally fit a linear model of price on year and mileage, writing a snapshot after each micro-batch.

    Each batch's moments are merged with those saved by the previous batch, so no advert is read twice
    and the model matches one fitted on the full dataset.
    """

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        moments = Moments.of(batch_df, [*PRICE_PREDICTORS, "price"])
        if previous_df := folder.versions("moments").latest(before=batch_id):
            moments += Moments.from_table(previous_df)
        folder.versions("moments").write(batch_id, moments.to_table(folder.spark))
        folder.versions().write(batch_id, _price_model_table(folder.spark, moments))

    return folder.for_each_batch(ads.select(*PRICE_PREDICTORS, "price"), update_model)


def _price_model_table(spark: SparkSession, moments: Moments) -> DataFrame:
    model = LinearModel.from_moments(moments, "price", PRICE_PREDICTORS)
    coefficients = [model.intercept, *model.slopes] if model.is_unique else [None] * 3
    summary = model.summary()
    return small_table(
        spark,
        [(model.n, *coefficients, summary.r_squared, summary.residual_se)],
        """n bigint, intercept double, year_coefficient double, mileage_coefficient double,
           r_squared double, residual_se double""",
    )
