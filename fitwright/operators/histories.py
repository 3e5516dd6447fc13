"""State propagation through ordered record histories of any length.

Each record's output state depends on its input state, which window functions cannot express. A sequential
scan would put a whole history in one task. Instead, each history is split into short runs, and each run computes
a transition table over all possible states. These tables form a much shorter history, which is scanned recursively
to find each run's initial state. This is the parallel prefix scan of a finite automaton (Ladner and Fischer 1980).
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    inline,
    lit,
    raise_error,
    size,
    struct,
    transform,
    when,
)

from fitwright.functions.columns import as_column
from fitwright.operators.ordering import has_skewed_group, scan_in_order
from fitwright.operators.rules import Rule, apply_rules_to_fields
from fitwright.sources.scratch import checkpoint

RECORDS_PER_RUN = 64

# State transition function: (input state, record) -> output state.
_Step = Callable[[Column, Column], Column]


def add_history_position(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each history. `order_by` must be unique within a history."""
    with_ones_df = df.withColumn("_one", lit(1))
    scanned_df = scan_in_order(
        with_ones_df, order_by, by, sums=["_one"], sliced=has_skewed_group(df, by)
    )
    return scanned_df.withColumn(name, col("_one_running")).drop(
        "_one", "_one_running", "_one_total"
    )


def apply_stateful_rules(
    facts_df: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str],
    position_column: str,
    state_columns: tuple[str, str],
    values: Sequence,
) -> DataFrame:
    """Apply the rules to each history in order, feeding one record's output state into the next record.

    `state_columns` names the output and input state columns. A non-null input overrides the propagated state,
    and the first record of a history must have one. `values` lists the states that can be propagated; propagating
    any other fails the job. `position_column` is a 1-based row number per history, as from `add_history_position`.
    """
    (output_column, input_column), dtypes = state_columns, dict(facts_df.dtypes)
    valid_states = lit(list(values)).cast(f"array<{dtypes[input_column]}>")

    def evaluate_rules(input_state: Column, record: Column) -> dict[str, Column]:
        return apply_rules_to_fields(
            rules,
            {name: record[name] for name in facts_df.columns}
            | {input_column: input_state},
            dtypes,
        )

    def resolve_input(state: Column, record: Column) -> Column:
        return coalesce(
            record[input_column], when(array_contains(valid_states, state), state)
        )

    def transition(state: Column, record: Column) -> Column:
        next_state = transform(
            array(resolve_input(state, record)),
            lambda x: when(x.isNotNull(), evaluate_rules(x, record)[output_column]),
        )
        return next_state[0].cast(dtypes[input_column])

    history_key = struct(*map(as_column, by))
    record_index = as_column(position_column).cast("bigint") - 1
    records_df = checkpoint(
        facts_df.select(history_key, record_index, struct("*")).toDF(
            "history", "place", "record"
        )
    )
    max_length = records_df.selectExpr("nvl(max(place), 0) + 1").first()[0]
    null_state = lit(None).cast(dtypes[input_column])
    propagated_df = _propagate_state(
        records_df, max_length, transition, array_prepend(valid_states, null_state)
    )

    state_error = raise_error(
        f"A record without {input_column} was handed none of the listed values."
    )
    resolved_df = propagated_df.select(
        "record",
        coalesce(resolve_input(col("value"), col("record")), state_error).alias(
            "value"
        ),
    )
    return resolved_df.select(
        *(
            field.alias(name)
            for name, field in evaluate_rules(col("value"), col("record")).items()
        )
    )


def _propagate_state(
    records_df: DataFrame, max_length: int, transition: _Step, states: Column
) -> DataFrame:
    """Add each `record`'s incoming state as `value`. The first element of `states` is null, meaning no state."""
    grouped = records_df.groupBy("history", expr(f"place DIV {RECORDS_PER_RUN} AS run"))
    runs_df = grouped.agg(
        expr("collect_list(struct(place, record)) AS members")
    ).selectExpr(
        "history",
        "run AS place",
        "array_sort(members, (a, b) -> int(a.place - b.place)) AS members",
    )
    if max_length <= RECORDS_PER_RUN:
        runs_df = runs_df.withColumn("value", states[0])
    else:
        runs_df = checkpoint(runs_df)
        initial_states_df = _compute_initial_states(
            runs_df, math.ceil(max_length / RECORDS_PER_RUN), transition, states
        )
        runs_df = runs_df.join(
            initial_states_df.hint("merge"), ["history", "place"], "left"
        )

    input_states = aggregate(
        F.slice("members.record", 1, size("members") - 1),
        array("value"),
        lambda acc, record: array_append(acc, transition(element_at(acc, -1), record)),
    )
    exploded_df = runs_df.select(
        "history", inline(arrays_zip("members", input_states.alias("value")))
    )
    return exploded_df.select("history", "members.*", "value")


def _compute_initial_states(
    runs_df: DataFrame, max_runs: int, transition: _Step, states: Column
) -> DataFrame:
    """Compute the initial state `value` of each run in a multi-run history by scanning the transition tables."""

    def look_up_next_state(state: Column, transition_table: Column) -> Column:
        return transition_table[
            (greatest(array_position(states, state), lit(1)) - 1).cast("int")
        ]

    transition_table = transform(
        states, lambda state: aggregate("members.record", state, transition)
    )
    multi_run_df = runs_df.where(f"place > 0 OR size(members) = {RECORDS_PER_RUN}")
    transitions_df = multi_run_df.select(
        "history", "place", transition_table.alias("record")
    )
    return _propagate_state(transitions_df, max_runs, look_up_next_state, states).drop(
        "record"
    )
