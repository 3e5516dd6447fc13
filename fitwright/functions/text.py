"""String column helpers for missing-value placeholders, delimited lists and display formatting."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    element_at,
    lit,
    nullif,
    size,
    split,
    when,
)

from fitwright.functions.columns import ColumnOrName, as_column

# Strings that represent missing values in raw tables, keyed by their name in profiles.
PLACEHOLDERS = {"empty": "", "space": " ", "dash": "-", "na": "N/A", "tbd": "tbd"}
ALL_PLACEHOLDERS = tuple(PLACEHOLDERS.values())
BLANK_PLACEHOLDERS = ("", " ", "-")


def without_placeholders(
    column: ColumnOrName, placeholders: Sequence[str] = ALL_PLACEHOLDERS
) -> Column:
    """Replace strings that exactly match a placeholder with null."""
    text = as_column(column)
    return when(~text.isin(*placeholders), text)


def split_tokens(column: ColumnOrName, separator: str = ",") -> Column:
    """Split a delimited string. Empty tokens are kept except a trailing one, and null yields an empty array."""
    tokens = split(coalesce(as_column(column), lit("")), re.escape(separator))
    has_trailing_empty = (element_at(tokens, -1) == "").cast("int")
    return F.slice(tokens, 1, size(tokens) - has_trailing_empty)


def level_code(column: ColumnOrName, levels: Sequence[str]) -> Column:
    """Encode a string as its 1-based index in `levels`, or null if it is not one of them."""
    position = array_position(lit(list(levels)), as_column(column))
    return nullif(position, lit(0)).cast("int")


def format_mean_sd(mean: Column, sd: Column) -> Column:
    """Format a mean and standard deviation as "0.95 (0.40)", rounding half away from zero; null if either is null."""
    mean_text, sd_text = (
        value.try_cast("decimal(38,2)").cast("string") for value in (mean, sd)
    )
    return concat(mean_text, lit(" ("), sd_text, lit(")"))
