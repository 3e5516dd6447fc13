"""Convert dirty numeric values and strings to doubles, returning null for invalid input.

The SQL templates use `{x}` as a column placeholder. Operators that apply the same logic to many columns
format them directly, since one SQL string is far cheaper to build than a tree of `Column` objects.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, when

from fitwright.functions.columns import ColumnOrName, as_column, quoted

# A decimal number with optional sign, exponent and surrounding spaces. Spark's own cast is more
# lenient: it also accepts "1d", "0x1p3", "NaN" and "Infinity".
DECIMAL_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"

FINITE_OR_NULL_SQL = "if(abs(double({x})) < double('inf'), double({x}), NULL)"
PARSE_NUMBER_SQL = (
    rf"if({{x}} RLIKE r'\A{DECIMAL_PATTERN}\z', {FINITE_OR_NULL_SQL}, NULL)"
)
# Merging partial variances can leave a tiny positive rounding error for a constant column, which
# would then be mistaken for a valid divisor. The second factor forces it to exactly 0.
SAMPLE_VARIANCE_SQL = "var_samp({x}) * int(min({x}) < max({x}))"


def finite(column: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinity with null."""
    return expr(FINITE_OR_NULL_SQL.format(x=quoted(column)))


def parse_number(column: str) -> Column:
    """Parse a string as a double, returning null unless it is a finite decimal number."""
    return expr(PARSE_NUMBER_SQL.format(x=quoted(column)))


def parse_integer(column: ColumnOrName) -> Column:
    """Parse a string as a 32-bit integer, returning null if it is invalid or out of range."""
    text = as_column(column)
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def clean_amount(column: str) -> Column:
    """Parse an amount such as "$1,250.00" by stripping everything but digits and dots, including any minus sign."""
    digits_sql = f"regexp_replace({quoted(column)}, '[^0-9.]', '')"
    return expr(f"nullif(try_cast({digits_sql} AS double), double('inf'))")


def round_to_class(column: ColumnOrName) -> Column:
    """Round to the nearest integer class label. Ties round toward positive infinity, so -0.5 is class 0."""
    return floor(as_column(column) + 0.5).cast("int")


def sample_variance(column: str) -> Column:
    """Return an aggregate for the sample variance (divisor n - 1) that is exactly 0 for a constant column."""
    return expr(SAMPLE_VARIANCE_SQL.format(x=quoted(column)))
