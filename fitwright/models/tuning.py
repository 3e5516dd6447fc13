"""Cross-validated accuracy over a hyperparameter grid."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from fitwright.sources.tables import small_table


@dataclass(frozen=True)
class TuningCurve:
    """Mean accuracy across folds for each hyperparameter value, evaluated on `n` rows."""

    n: int
    accuracy: Mapping[float, Fraction | None]

    @classmethod
    def from_folds(
        cls, fold_sizes: Sequence[int], correct_counts: Mapping[float, Sequence[int]]
    ) -> Self:
        """Build a curve from fold sizes and each value's correct predictions per fold. Empty folds are skipped."""

        def compute_mean_accuracy(counts: Sequence[int]) -> Fraction | None:
            accuracies = [
                Fraction(count, size) for count, size in zip(counts, fold_sizes) if size
            ]
            return sum(accuracies) / len(accuracies) if accuracies else None

        return cls(
            sum(fold_sizes),
            {
                value: compute_mean_accuracy(counts)
                for value, counts in correct_counts.items()
            },
        )

    @property
    def best(self) -> float:
        """The most accurate hyperparameter value. Ties go to the largest, which gives the simplest model."""
        return max(self.accuracy, key=lambda value: (self.accuracy[value] or 0, value))

    def to_table(self, spark: SparkSession, param_ddl: str) -> DataFrame:
        """Return one row per hyperparameter value with `n`, `accuracy` and `is_best`.

        `param_ddl` declares the name and type of the hyperparameter column, such as "k int".
        """
        best_value = self.best
        return small_table(
            spark,
            [
                (
                    value,
                    self.n,
                    None if accuracy is None else float(accuracy),
                    value == best_value,
                )
                for value, accuracy in self.accuracy.items()
            ],
            f"{param_ddl}, n bigint, accuracy double, is_best boolean",
        )
