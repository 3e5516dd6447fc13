"""Feature scaling for numeric and vector columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, posexplode, zip_with

from fitwright.functions.columns import as_column, double_sql, quoted
from fitwright.operators.frames import coerce_numeric, unpivot_columns
from fitwright.operators.joins import attach
from fitwright.operators.normality import check_normality
from fitwright.operators.profile import compute_column_stats
from fitwright.operators.quantiles import QUARTILES, Quantiles, compute_quantiles

_IDENTITY_SCALE = (0.0, 1.0)
_DIVISOR_SQL = "coalesce(nullif(max(abs(col)), 0), 1) AS divisor"


@dataclass(frozen=True)
class Scale:
    """Scales each column as (x - center) / spread, yielding null if the spread is 0 or None."""

    parameters: Mapping[str, Sequence[float | None]]

    @classmethod
    def from_ranges(cls, ranges: Mapping[str, Sequence[float | None]]) -> Self:
        """Build a scaler that maps each column's (low, high) range to [0, 1]."""
        return cls(
            {c: (lo, None if lo is None else hi - lo) for c, (lo, hi) in ranges.items()}
        )

    @classmethod
    def unit_range(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit a scaler that maps each column's observed range to [0, 1]. Constant columns become 0."""
        ranges = {
            name: (s.minimum, s.maximum)
            for name, s in compute_column_stats(df, columns).items()
        }
        params = cls.from_ranges(ranges).parameters
        return cls(
            {name: (low, spread or 1.0) for name, (low, spread) in params.items()}
        )

    @classmethod
    def min_max(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit a min-max scaler.

        Unlike `unit_range`, columns that sum to 0 are left unscaled and other constant columns become null.
        """

        def get_range(stats: Row) -> tuple[float | None, float | None]:
            return (
                _IDENTITY_SCALE if stats.total == 0 else (stats.minimum, stats.maximum)
            )

        return cls.from_ranges(
            {
                name: get_range(s)
                for name, s in compute_column_stats(df, columns).items()
            }
        )

    @classmethod
    def z_score(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit a z-score scaler using the mean and sample standard deviation."""
        return cls(
            {
                name: (s.mean, s.sd)
                for name, s in compute_column_stats(df, columns).items()
            }
        )

    @classmethod
    def robust(cls, quantiles: Quantiles, columns: Sequence[str]) -> Self:
        """Build a scaler from the median and IQR. Columns with a zero or undefined IQR are left unscaled."""

        def get_center_and_spread(
            q1: float | None, median: float | None, q3: float | None
        ) -> tuple:
            return _IDENTITY_SCALE if q1 == q3 else (median, q3 - q1)

        return cls(
            {
                name: get_center_and_spread(*(quantiles[name][p] for p in QUARTILES))
                for name in columns
            }
        )

    @property
    def usable_columns(self) -> list[str]:
        """Columns with a known, non-zero spread. All others scale to null."""
        return [name for name, (_, spread) in self.parameters.items() if spread]

    def apply(self, df: DataFrame) -> DataFrame:
        """Return `df` with the fitted columns scaled."""
        scaled_columns = {
            name: expr(
                f"try_divide({quoted(name)} - {double_sql(center)}, {double_sql(spread)})"
            )
            for name, (center, spread) in self.parameters.items()
        }
        return coerce_numeric(df, list(scaled_columns)).withColumns(scaled_columns)


def choose_scale(
    df: DataFrame, columns: Sequence[str], key: str, alpha: float = 0.05
) -> tuple[Scale, dict[str, str]]:
    """Fit z-score scaling for columns that pass a normality test and robust scaling for the rest.

    Returns the scaler and the method chosen for each column, "zscore" or "robust".
    """
    normality_df = check_normality(df, columns, key, alpha=alpha).select(
        "column_name", "is_normal"
    )
    is_normal = dict(normality_df.collect())
    parameters = {}
    if normal_columns := [name for name in columns if is_normal[name]]:
        parameters |= Scale.z_score(df, normal_columns).parameters
    if other_columns := [name for name in columns if not is_normal[name]]:
        parameters |= Scale.robust(
            compute_quantiles(df, other_columns, QUARTILES), other_columns
        ).parameters
    return Scale(parameters), {
        name: "zscore" if is_normal[name] else "robust" for name in columns
    }


def scale_standard(
    df: DataFrame,
    columns: Sequence[str],
    method: Literal["robust", "zscore"] = "robust",
) -> DataFrame:
    """Standardize the columns using statistics computed from `df`."""
    if method == "zscore":
        return Scale.z_score(df, columns).apply(df)
    if method == "robust":
        return Scale.robust(compute_quantiles(df, columns, QUARTILES), columns).apply(
            df
        )
    raise ValueError(f"Unknown scaling method {method!r}.")


@dataclass(frozen=True)
class ScaleVectors:
    """Scales array columns element-wise by fixed divisors."""

    divisors: Mapping[str, Sequence[float]]

    @classmethod
    def by_max(cls, df: DataFrame, vector_columns: Sequence[str]) -> Self:
        """Fit a max-abs scaler per array position. Positions whose max absolute value is 0 are left unscaled."""
        exploded_df = unpivot_columns(df, vector_columns).select(
            "column_name", posexplode("value")
        )
        rows = sorted(
            exploded_df.groupBy("column_name", "pos").agg(expr(_DIVISOR_SQL)).collect()
        )
        return cls(
            {
                name: [row.divisor for row in rows if row.column_name == name]
                for name in vector_columns
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Scale the fitted columns that are present in `df`, so scoring data can omit the target columns."""
        literals = {
            name: ", ".join(map(double_sql, values))
            for name, values in self.divisors.items()
            if name in df.columns
        }
        return df.withColumns(
            {
                name: _divide_elementwise(name, expr(f"array({sql})"))
                for name, sql in literals.items()
            }
        )


def scale_max_abs(
    df: DataFrame, vector_columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Divide each position of the array columns by its maximum absolute value, unless that is 0.

    With `by`, divisors are computed per group and array lengths may differ between groups.
    """
    if not by:
        return ScaleVectors.by_max(df, vector_columns).apply(df)
    divisors_df = (
        df.select(*by, posexplode(concat(*vector_columns)))
        .groupBy(*by, "pos")
        .agg(expr(_DIVISOR_SQL))
    )
    divisor_array = expr(
        "array_sort(collect_list(struct(pos, divisor))).divisor AS _divisors"
    )
    scaled_columns, start = {}, lit(1)
    for name in vector_columns:
        size = F.size(as_column(name))
        scaled_columns[name] = _divide_elementwise(
            name, F.slice("_divisors", start, size)
        )
        start += size
    return (
        attach(df, divisors_df.groupBy(*by).agg(divisor_array), by)
        .withColumns(scaled_columns)
        .drop("_divisors")
    )


def _divide_elementwise(vector_column: str, divisors: Column) -> Column:
    return zip_with(
        as_column(vector_column),
        divisors.cast("array<double>"),
        lambda x, divisor: x / divisor,
    )
