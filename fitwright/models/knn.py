"""K-nearest neighbours (k-NN) classification."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    element_at,
    expr,
    lit,
    map_from_arrays,
    transform,
)

from fitwright.functions.columns import as_column, quoted
from fitwright.functions.vectors import argmax
from fitwright.models.classes import distinct_classes
from fitwright.models.tuning import TuningCurve
from fitwright.operators.frames import coerce_numeric
from fitwright.operators.joins import salted_join
from fitwright.operators.neighbours.search import (
    POINT_KEY,
    DistinctPoints,
    deduplicate_points,
    prepare_search_rows,
    find_nearest_points,
)
from fitwright.sources.parameters import load_parameters, save_parameters

K_GRID = tuple(range(3, 26, 2))
# Distances within this tolerance count as ties, to absorb rounding error in scaled features.
TIE_TOLERANCE = 1e-9

_HAS_NO_NULLS_SQL = "NOT exists(point, x -> x IS NULL)"
_EXAMPLES_SCHEMA = "point array<double>, label int"


@dataclass(frozen=True)
class NeighbourClassifier:
    """A fitted k-NN classifier. `classes` is sorted, and `class_type` is the SQL type of its values.

    `examples` holds each training row's `point` and its 1-based class index as `label`. It is as large as the
    training data, so it stays a DataFrame: it is saved as Parquet, and never collected or broadcast.
    """

    columns: Sequence[str]
    k: int
    classes: list
    class_type: str
    examples: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], label: str, k: int
    ) -> Self:
        """Store the rows with a non-null label and no missing features. Duplicate rows each get a vote."""
        if k < 1:
            raise ValueError(f"At least one neighbour must vote, not {k}.")
        class_type = dict(train_df.dtypes)[label]
        classes = (
            [False, True]
            if class_type == "boolean"
            else distinct_classes(train_df, label)
        )
        class_index = array_position(
            lit(classes).cast(f"array<{class_type}>"), as_column(label)
        ).cast("int")
        numeric_df, coordinate_cols = _add_coordinates(train_df, columns)
        examples_df = numeric_df.select(
            array(*coordinate_cols).cast("array<double>"), class_index
        ).toDF("point", "label")
        return cls(
            list(columns),
            k,
            classes,
            class_type,
            examples_df.where(f"label > 0 AND {_HAS_NO_NULLS_SQL}"),
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add `n_neighbours`, `votes` (a map from every class to its vote count) and the `predicted` class.

        The k nearest examples vote, including all ties at the k-th distance. Tied votes resolve to the lowest
        class. Rows with a missing feature have no neighbours, and rows without neighbours get a null prediction.
        """
        numeric_df, coordinate_cols = _add_coordinates(df, self.columns)
        queries_df = prepare_search_rows(
            numeric_df,
            array(*coordinate_cols).cast("array<double>"),
            is_candidate=False,
        )
        candidates_df = prepare_search_rows(
            self.examples, col("point"), is_query=False, label=col("label")
        )
        points = deduplicate_points(queries_df.where(_HAS_NO_NULLS_SQL), candidates_df)

        class_votes_sql = ", ".join(
            f"sum(if(label = {index + 1}, weight, 0))"
            for index in range(len(self.classes))
        )
        vote_counts = (
            expr(f"array({class_votes_sql})").cast("array<bigint>").alias("tally")
        )
        neighbours_df = find_nearest_points(points, self.k, TIE_TOLERANCE)
        votes_df = _join_point_results(
            queries_df, points, neighbours_df.groupBy("point_id").agg(vote_counts)
        )

        classes = lit(self.classes).cast(f"array<{self.class_type}>")
        votes = coalesce(
            "tally", array_repeat(lit(0).cast("bigint"), len(self.classes))
        )
        output_cols = {
            "n_neighbours": aggregate(
                votes, lit(0).cast("bigint"), lambda acc, x: acc + x
            ),
            "votes": map_from_arrays(classes, votes),
            "predicted": classes[argmax("tally")],
        }
        passthrough_cols = (
            col("row")[name].alias(name)
            for name in df.columns
            if name not in output_cols
        )
        return votes_df.select(
            *passthrough_cols,
            *(value.alias(name) for name, value in output_cols.items()),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save k, the columns, the classes and the examples to a new directory."""
        self.examples.write.parquet(f"{path}/examples")
        save_parameters(
            spark,
            f"{path}/settings",
            [self.columns, self.k, self.classes, self.class_type],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier written by `save`."""
        examples_df = spark.read.schema(_EXAMPLES_SCHEMA).parquet(f"{path}/examples")
        return cls(*load_parameters(spark, f"{path}/settings"), examples_df)


def knn_classify(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str], label: str, k: int
) -> DataFrame:
    """Add `predicted` to the test rows: the most frequent label among the k nearest training rows.

    All ties at the k-th distance vote, and tied votes resolve to the lowest label. Rows with a
    missing feature get a null prediction.
    """
    combined_df = test_df.withColumn("_asks", lit(True)).unionByName(
        train_df.select(*columns, label, lit(False).alias("_asks")),
        allowMissingColumns=True,
    )
    is_query = col("_asks")
    predictions_df = _predict_by_vote(
        combined_df,
        columns,
        label,
        [k],
        fold=lit(0),
        is_query=is_query,
        is_candidate=~is_query,
    )
    return predictions_df.select(
        *test_df.columns, col("predictions")[0].alias("predicted")
    )


def knn_cross_predict(
    df: DataFrame, columns: Sequence[str], label: str, ks: Sequence[int] = K_GRID
) -> DataFrame:
    """Add out-of-fold `predictions`, one per k, using the fold assignments in the `fold` column.

    Fold 0 holds the test rows, which are predicted from all other folds and never vote. A single
    neighbour search at the largest k covers the whole grid, every fold and the test rows.
    """
    fold = col("fold")
    return _predict_by_vote(
        df, columns, label, ks, fold=fold, is_query=lit(True), is_candidate=fold > 0
    )


def knn_tuning(
    predictions_df: DataFrame, label: str, ks: Sequence[int] = K_GRID
) -> TuningCurve:
    """Compute the cross-validated accuracy of each k from the output of `knn_cross_predict`."""
    correct_counts = (
        expr(f"count_if(predictions[{index}] = {quoted(label)})")
        for index in range(len(ks))
    )
    folds = (
        predictions_df.where("fold > 0")
        .groupBy("fold")
        .agg(count("*").alias("n"), array(*correct_counts).alias("right"))
        .collect()
    )
    correct_by_k = {
        k: [fold.right[index] for fold in folds] for index, k in enumerate(ks)
    }
    return TuningCurve.from_folds([fold.n for fold in folds], correct_by_k)


def _predict_by_vote(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    ks: Sequence[int],
    fold: Column,
    is_query: Column,
    is_candidate: Column,
) -> DataFrame:
    class_values = distinct_classes(df.where(is_candidate), label)
    classes = lit(class_values).cast(f"array<{dict(df.dtypes)[label]}>")
    class_index = array_position(classes, as_column(label))
    numeric_df, coordinate_cols = _add_coordinates(df, columns)
    search_df = prepare_search_rows(
        numeric_df,
        array(*coordinate_cols).cast("array<double>"),
        is_query,
        is_candidate & class_index.isNotNull(),
        fold,
        label=coalesce(class_index, lit(0)).cast("int"),
    )
    points = deduplicate_points(search_df.where(_HAS_NO_NULLS_SQL))

    # The neighbours are already partitioned by query, so neither aggregation shuffles. Vote count and
    # label are packed into one integer, so max() picks the most votes and breaks ties by lowest label.
    base = len(class_values) + 1
    vote_counts = (expr(f"sum(if(n_nearer < {k}, weight, 0)) AS votes_{k}") for k in ks)
    top_labels_sql = ", ".join(
        f"int(pmod(-max(votes_{k} * {base} - label), {base}))" for k in ks
    )
    top_labels_df = (
        find_nearest_points(points, max(ks), TIE_TOLERANCE)
        .groupBy("point_id", "label")
        .agg(*vote_counts)
        .groupBy("point_id")
        .agg(expr(f"array({top_labels_sql}) AS winners"))
    )
    predictions = transform("winners", lambda index: element_at(classes, index))
    joined_df = _join_point_results(search_df.where("is_query"), points, top_labels_df)
    return joined_df.select("row.*", predictions.alias("predictions")).drop(
        *coordinate_cols
    )


def _add_coordinates(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add a numeric copy of each column and return the DataFrame and the new column names."""
    coordinate_cols = {
        f"_coordinate_{index}": as_column(name) for index, name in enumerate(columns)
    }
    return coerce_numeric(df.withColumns(coordinate_cols), list(coordinate_cols)), list(
        coordinate_cols
    )


def _join_point_results(
    queries_df: DataFrame, points: DistinctPoints, results_df: DataFrame
) -> DataFrame:
    """Left-join the results for each `point_id` back to the query rows."""
    keyed_results_df = results_df.join(
        points.table.select("point_id", *POINT_KEY).hint("merge"), "point_id"
    )
    return salted_join(
        queries_df, keyed_results_df, POINT_KEY, "left", points.most_copies
    )
