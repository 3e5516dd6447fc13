"""Business rules as column expressions, so batch and streaming scoring need no shuffle.

    discount = Rule("loyal", lambda r: r.years > 5, {"price": lambda r: r.price * 0.9})

A rule receives a record `r` that exposes the columns of a row as attributes.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_repeat,
    coalesce,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from fitwright.functions.columns import as_column, case_when, sum_columns
from fitwright.operators.frames import with_columns_no_pushdown


class Record:
    """Exposes a row's columns to rules as attributes, with optional per-field overrides."""

    def __init__(self, overrides: Mapping[str, Column] | None = None):
        self.__dict__.update(overrides or {})

    def __getattr__(self, name: str) -> Column:
        return as_column(name)


@dataclass(frozen=True)
class Rule:
    """A condition and the field assignments (constants or functions of the record) to apply on a match.

    Rules run in descending priority, with ties broken by list order. Consecutive rules that share a
    `group` are mutually exclusive: only the first match fires.
    """

    name: str
    when: Callable[[Record], Column]
    then: Mapping[str, Any] = field(default_factory=dict)
    priority: int = 0
    group: str | None = None


def _sort_by_priority(rules: Sequence[Rule]) -> list[Rule]:
    return sorted(rules, key=lambda rule: -rule.priority)


def _group_exclusive_rules(rules: Sequence[Rule]) -> list[list[Rule]]:
    """Split the rules into groups of mutually exclusive rules, in evaluation order."""
    return [
        list(group)
        for _, group in groupby(
            _sort_by_priority(rules), lambda rule: rule.group or id(rule)
        )
    ]


def _get_assigned_fields(rules: Sequence[Rule]) -> list[str]:
    return list(dict.fromkeys(name for rule in rules for name in rule.then))


def _evaluate_conditions(
    rules: Iterable[Rule], record: Record
) -> list[tuple[Column, Rule]]:
    return [(rule.when(record), rule) for rule in rules]


def _first_matching_rule_name(conditions: Sequence[tuple[Column, Rule]]) -> Column:
    return case_when((condition, rule.name) for condition, rule in conditions)


def _apply_first_matching_rule(
    conditions: Sequence[tuple[Column, Rule]], record: Record, dtypes: Mapping[str, str]
) -> dict[str, Column]:
    """Return the value of each assigned field after the first matching rule fires."""

    def build_field_update(name: str) -> Column:
        current = getattr(record, name)
        assignments = (
            (condition, rule.then.get(name, current)) for condition, rule in conditions
        )
        cases = (
            (condition, lit(value(record) if _is_function(value) else value))
            for condition, value in assignments
        )
        return case_when(cases, current).cast(dtypes[name])

    return {
        name: build_field_update(name)
        for name in _get_assigned_fields([rule for _, rule in conditions])
    }


def _is_function(value: Any) -> bool:
    return callable(value) and not isinstance(value, Column)


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], trace: str | None = None
) -> DataFrame:
    """Evaluate each rule once in priority order. Later rules see updates made by earlier ones.

    Assigned fields must already exist, and their types are preserved. If `trace` is set, an array
    column with that name is added, listing the rules that fired.
    """
    scored_df = df
    dtypes = dict(df.dtypes)
    fired_columns = []
    for index, group in enumerate(_group_exclusive_rules(rules)):
        conditions = _evaluate_conditions(group, Record())
        updates = _apply_first_matching_rule(conditions, Record(), dtypes)
        if trace:
            fired_columns.append(f"_fired_{index}")
            updates[fired_columns[-1]] = _first_matching_rule_name(conditions)
        scored_df = scored_df.withColumns(updates)

    output_columns = {name: as_column(name) for name in _get_assigned_fields(rules)}
    if trace:
        output_columns[trace] = array_compact(array(*fired_columns))
    return with_columns_no_pushdown(scored_df, output_columns).drop(*fired_columns)


def apply_rules_to_fields(
    rules: Sequence[Rule], fields: Mapping[str, Column], dtypes: Mapping[str, str]
) -> dict[str, Column]:
    """Like `apply_rules`, but for a record of arbitrary expressions, such as the fields of an array element."""
    fields = dict(fields)
    for group in _group_exclusive_rules(rules):
        record = Record(fields)
        fields |= _apply_first_matching_rule(
            _evaluate_conditions(group, record), record, dtypes
        )
    return fields


def apply_rules_until_stable(
    df: DataFrame, rules: Sequence[Rule], max_steps: int = 20
) -> DataFrame:
    """Repeatedly fire the highest-priority matching rule until no rule matches.

    Adds `firings` (a count), `last_rule` (the last rule that fired) and `settled` (false if a rule
    still matches after `max_steps`). The loop runs within each row, in a single pass over the data.
    """
    sorted_rules = _sort_by_priority(rules)
    fields = _get_assigned_fields(rules)

    def build_state(
        values: Mapping[str, Column],
        firings: Column,
        last_rule: Column,
        should_continue: Column,
    ) -> Column:
        progress = {
            "firings": firings,
            "last_rule": last_rule,
            "_more": should_continue,
        }
        return struct(
            *(value.alias(name) for name, value in {**values, **progress}.items())
        )

    def step(state: Column, _: Column) -> Column:
        record = Record({name: state[name] for name in fields})
        conditions = _evaluate_conditions(sorted_rules, record)
        fired_rule = _first_matching_rule_name(conditions)
        values = _apply_first_matching_rule(conditions, record, dict(df.dtypes))
        has_fired = fired_rule.isNotNull()
        firings = state["firings"] + has_fired.cast("int")
        last_rule = coalesce(fired_rule, state["last_rule"])
        return F.when(
            state["_more"], build_state(values, firings, last_rule, has_fired)
        ).otherwise(state)

    initial_state = build_state(
        {name: as_column(name) for name in fields},
        lit(0),
        lit(None).cast("string"),
        lit(True),
    )
    final_state = aggregate(array_repeat(lit(0), max_steps), initial_state, step)
    passthrough_columns = [name for name in df.columns if name not in fields]
    is_stable = _first_matching_rule_name(
        _evaluate_conditions(sorted_rules, Record())
    ).isNull()
    return df.select(*passthrough_columns, inline(array(final_state))).select(
        *df.columns, "firings", "last_rule", is_stable.alias("settled")
    )


def add_first_match(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `first_rule` (the highest-priority match), its `priority`, and the match count `n_matching`."""
    conditions = _evaluate_conditions(_sort_by_priority(rules), Record())
    return df.withColumns(
        {
            "first_rule": _first_matching_rule_name(conditions),
            "priority": case_when(
                (condition, rule.priority) for condition, rule in conditions
            ),
            "n_matching": sum_columns(
                condition.eqNullSafe(True).cast("int") for condition, _ in conditions
            ),
        }
    )


def compute_rule_coverage(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `n_fired` and `share` of records per `rule_name`, including rules that never fire."""

    def build_coverage_struct(name: str) -> Column:
        n_fired = count_if(array_contains("_trace", name))
        return struct(lit(name).alias("rule_name"), n_fired.alias("n_fired"))

    coverage_per_rule = inline(
        array(*(build_coverage_struct(rule.name) for rule in rules))
    )
    return (
        apply_rules(df, rules, trace="_trace")
        .agg(coverage_per_rule, count("*").alias("n"))
        .select("rule_name", "n_fired", try_divide("n_fired", "n").alias("share"))
    )


def rule_exists(condition: Column, among: Column | bool = True) -> Column:
    """Build an aggregate testing whether any row matching `among` meets `condition` (false if no rows match)."""
    return count_if(condition & among) > 0


def rule_forall(condition: Column, among: Column | bool = True) -> Column:
    """Build an aggregate testing whether all rows matching `among` meet `condition` (true if no rows match)."""
    return ~rule_exists(~condition.eqNullSafe(True), among)
