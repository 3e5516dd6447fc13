"""Naive Bayes over categorical and normally distributed features.

Per-level counts are kept in a DataFrame, so categorical features can have any cardinality. All
other model parameters take only a few values per class.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    ln,
    map_from_arrays,
    sqrt,
    try_divide,
    try_element_at,
    when,
)

from fitwright.functions.columns import as_column, double_sql, quoted
from fitwright.functions.numbers import sample_variance
from fitwright.functions.vectors import argmax
from fitwright.models.classes import aggregate_by_class
from fitwright.operators.frames import coerce_numeric, unpivot_columns
from fitwright.operators.joins import LevelTable
from fitwright.sources.parameters import load_parameters, save_parameters
from fitwright.sources.scratch import checkpoint
from fitwright.sources.tables import small_table

# Replaces zero likelihoods, so that a single level never seen with a class does not rule it out.
LIKELIHOOD_FLOOR = 0.001

_COUNTS_SCHEMA = "column_name string, level string, counts array<bigint>"


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted naive Bayes model. Every sequence has one entry per class, in the order of `classes`."""

    classes: Sequence[Any]
    class_type: str
    priors: Sequence[float]
    category_totals: Mapping[str, Sequence[float]]
    means_and_sds: Mapping[str, Sequence[Sequence[float]]]
    laplace: float
    floor: float
    counts: LevelTable

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str,
        categories: Sequence[str] = (),
        numbers: Sequence[str] = (),
        laplace: float = 0.0,
        floor: float = LIKELIHOOD_FLOOR,
    ) -> Self:
        """Fit the model on rows with a non-null label, ignoring missing values per feature.

        A numeric feature is excluded unless it has at least two distinct values in every class.
        """
        labelled_df = coerce_numeric(df, numbers).where(as_column(label).isNotNull())
        gaussian_aggs = (
            array(avg(name), sqrt(sample_variance(name))) for name in numbers
        )
        class_stats = aggregate_by_class(
            labelled_df,
            label,
            array(*map(count, categories)).alias("present"),
            array(*gaussian_aggs).alias("normal"),
        )
        classes = [row.label for row in class_stats]
        counts = _count_levels(labelled_df, label, classes, categories)
        n_levels = (
            dict(counts.table.groupBy("column_name").count().collect())
            if laplace
            else {}
        )
        totals = {
            name: [
                row.present[index] + laplace * n_levels.get(name, 0)
                for row in class_stats
            ]
            for index, name in enumerate(categories)
        }
        gaussians = {
            name: [row.normal[index] for row in class_stats]
            for index, name in enumerate(numbers)
        }
        valid_gaussians = {
            name: params
            for name, params in gaussians.items()
            if all(sd for _, sd in params)
        }
        n_rows = sum(row.n for row in class_stats)
        priors = [row.n / n_rows for row in class_stats]
        return cls(
            classes,
            dict(df.dtypes)[label],
            priors,
            totals,
            valid_gaussians,
            laplace,
            floor,
            counts,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `posteriors`, a map from class to probability, and the most probable class as `predicted`.

        Missing values and unseen levels are ignored, and ties resolve to the lowest class.
        Supports streaming DataFrames.
        """
        numeric_cols = {
            f"_number_{i}": as_column(name) for i, name in enumerate(self.means_and_sds)
        }
        features_df = coerce_numeric(df.withColumns(numeric_cols), list(numeric_cols))
        log_terms = [[double_sql(math.log(prior))] for prior in self.priors]
        for numeric_col, gaussians in zip(numeric_cols, self.means_and_sds.values()):
            for class_terms, (mean, sd) in zip(log_terms, gaussians):
                z = f"({numeric_col} - {double_sql(mean)}) / {double_sql(sd)}"
                class_terms.append(
                    f"coalesce(-0.5 * pow({z}, 2) - ln({double_sql(sd)}), 0)"
                )
        for index, name in enumerate(self.category_totals):
            log_likelihoods = {
                f"_level_{index}_{class_index}": ln(
                    when(likelihood > 0, likelihood).otherwise(self.floor)
                )
                for class_index, likelihood in enumerate(self._likelihoods(name))
            }
            features_df = self.counts.attach(features_df, name, log_likelihoods)
            for class_terms, column in zip(log_terms, log_likelihoods):
                class_terms.append(f"coalesce({column}, 0)")

        scores = {
            f"_score_{i}": expr(" + ".join(class_terms))
            for i, class_terms in enumerate(log_terms)
        }
        posteriors = (
            f"1 / ({' + '.join(f'exp({other} - {score})' for other in scores)})"
            for score in scores
        )
        classes = lit(list(self.classes)).cast(f"array<{self.class_type}>")
        return (
            features_df.withColumns(scores)
            .withColumn(
                "_chances",
                expr(f"array({', '.join(posteriors)})").cast("array<double>"),
            )
            .select(
                *map(as_column, df.columns),
                map_from_arrays(classes, "_chances").alias("posteriors"),
                get(classes, argmax("_chances")).alias("predicted"),
            )
        )

    def score(self, df: DataFrame, positive: Any = True) -> DataFrame:
        """Add the positive class's probability as `posterior`, and `predicted` as in `predict`."""
        posterior = coalesce(try_element_at("posteriors", lit(positive)), lit(0.0))
        return self.predict(df).select(
            *df.columns, posterior.alias("posterior"), "predicted"
        )

    def _likelihoods(self, feature: str) -> list[Column]:
        return [
            expr(
                f"try_divide(counts[{class_index}] + {double_sql(self.laplace)}, {double_sql(total)})"
            )
            for class_index, total in enumerate(self.category_totals[feature])
        ]

    def prior_table(self) -> DataFrame:
        """Return the `prior` probability of each `label`."""
        schema = f"label {self.class_type}, prior double"
        return small_table(
            self.counts.table.sparkSession, zip(self.classes, self.priors), schema
        )

    def likelihood_table(self) -> DataFrame:
        """Return `n`, `likelihood` and `class_prior` for each `feature`, `category` and `label`."""
        class_totals_df = small_table(
            self.counts.table.sparkSession,
            [
                (
                    feature,
                    class_index,
                    self.classes[class_index],
                    float(total),
                    self.priors[class_index],
                )
                for feature, totals in self.category_totals.items()
                for class_index, total in enumerate(totals)
            ],
            f"feature string, pos int, label {self.class_type}, total double, class_prior double",
        )
        likelihood = try_divide(col("n") + self.laplace, "total").alias("likelihood")
        return (
            self.counts.table.selectExpr(
                "column_name AS feature",
                "level AS category",
                "posexplode(counts) AS (pos, n)",
            )
            .join(broadcast(class_totals_df), ["feature", "pos"])
            .select("feature", "category", "label", "n", likelihood, "class_prior")
        )

    def normal_table(self) -> DataFrame:
        """Return the Gaussian `mean` and `sd` for each numeric `feature` and `label`."""
        return small_table(
            self.counts.table.sparkSession,
            [
                (feature, label, *mean_and_sd)
                for feature, gaussians in self.means_and_sds.items()
                for label, mean_and_sd in zip(self.classes, gaussians)
            ],
            f"feature string, label {self.class_type}, mean double, sd double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.counts.table.write.parquet(f"{path}/counts")
        params = {name: value for name, value in vars(self).items() if name != "counts"}
        save_parameters(spark, f"{path}/summary", params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        params = load_parameters(spark, f"{path}/summary")
        counts_df = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{path}/counts")
        return cls(**params, counts=LevelTable.measure(counts_df))


def _count_levels(
    df: DataFrame, label: str, classes: Sequence[Any], categories: Sequence[str]
) -> LevelTable:
    if not (classes and categories):
        return LevelTable(small_table(df.sparkSession, [], _COUNTS_SCHEMA), {})
    string_casts = (f"string({name}) AS {name}" for name in map(quoted, categories))
    counts_df = (
        unpivot_columns(
            df.selectExpr(f"{quoted(label)} AS _label", *string_casts),
            categories,
            ["_label"],
        )
        .where("value IS NOT NULL")
        .groupBy("column_name", col("value").alias("level"))
        .agg(
            array(*(count_if(col("_label") == name) for name in classes)).alias(
                "counts"
            )
        )
    )
    return LevelTable.measure(checkpoint(counts_df))
