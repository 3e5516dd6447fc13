"""A k-NN classifier that predicts toll road suitability from raw commute records."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import mode

from fitwright.functions.text import level_code
from fitwright.models.knn import NeighbourClassifier
from fitwright.operators.prepare.encode import Codes
from fitwright.operators.prepare.impute import FillNumbers
from fitwright.operators.prepare.recipe import Recipe, Step
from fitwright.operators.prepare.scale import Scale
from fitwright.operators.quantiles import QUARTILES, compute_quantiles
from fitwright.plans.datasets import TRIP_MEASURES, WEEKDAYS, is_toll_road_suitable

MEASURES = (*TRIP_MEASURES, "fuel_economy")
# Category levels, ordinal-encoded starting at 1. Any other destination is encoded as 2.
LEVELS = {"going_to": ("Home",), "day_of_week": WEEKDAYS}
# Quantile used as the threshold for low congestion.
LOW_CONGESTION_QUANTILE = 0.6


def build_encoding_steps(
    spark: SparkSession, columns: Sequence[str] = tuple(LEVELS)
) -> list[Step]:
    """Build the steps that ordinal-encode the destination and, if it is in `columns`, the day of the week."""
    return [
        Codes.given(spark, {name: LEVELS[name] for name in columns}),
        FillNumbers({"going_to": 2.0}),
    ]


@dataclass(frozen=True)
class CommuteClassifier:
    """A preprocessing recipe for raw commutes and the k-NN model fitted on its output."""

    recipe: Recipe
    model: NeighbourClassifier

    @classmethod
    def fit(cls, trips: DataFrame, k: int = 19) -> Self:
        """Fit on commutes that have a congestion value. Features with no values are excluded.

        Days other than Monday to Friday are imputed with the most frequent weekday, and missing measures
        with their median.
        """
        quantiles = compute_quantiles(
            trips,
            ["congestion", *MEASURES],
            [*QUARTILES, LOW_CONGESTION_QUANTILE],
            gaps_as_median=True,
        )
        weekday_mode = trips.agg(
            mode(level_code("day_of_week", WEEKDAYS), deterministic=True)
        ).first()[0]
        imputer = FillNumbers(
            {
                "day_of_week": weekday_mode,
                **FillNumbers.medians(quantiles, MEASURES).values,
            }
        )
        recipe = Recipe(
            [
                *build_encoding_steps(trips.sparkSession),
                imputer,
                Scale.robust(quantiles, MEASURES),
            ]
        )

        feature_cols = [
            "going_to",
            *(name for name, value in imputer.values.items() if value is not None),
        ]
        labelled_df = trips.withColumn(
            "actual",
            is_toll_road_suitable(quantiles["congestion"][LOW_CONGESTION_QUANTILE]),
        )
        return cls(
            recipe,
            NeighbourClassifier.fit(
                recipe.apply(labelled_df), feature_cols, "actual", k
            ),
        )

    def classify(self, trips: DataFrame) -> DataFrame:
        """Return `trip_id`, `n_neighbours`, the positive vote count `n_true` and the majority vote `predicted`."""
        features_df = self.recipe.apply(trips).select("trip_id", *self.model.columns)
        return self.model.classify(features_df).selectExpr(
            "trip_id",
            "n_neighbours",
            "votes[true] AS n_true",
            "coalesce(predicted, false) AS predicted",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save `recipe` and `model` under `path`."""
        self.recipe.save(spark, f"{path}/recipe")
        self.model.save(spark, f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier from a directory written by `save` or by any k-NN job on the commutes."""
        return cls(
            Recipe.load(spark, f"{path}/recipe"),
            NeighbourClassifier.load(spark, f"{path}/model"),
        )
