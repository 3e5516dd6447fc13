"""Track each policy's premium grade across renewals using the insurance rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, when

from fitwright.operators.histories import apply_stateful_rules, add_history_position
from fitwright.operators.ordering import has_skewed_group, scan_in_order
from fitwright.rulebooks.insurance import GRADES_PER_ACCIDENT, INSURANCE, WORST_GRADE
from fitwright.sources.scratch import checkpoint

_POLICY_KEY = ["policy_id"]
_FIELDS = ("previous_grade", "accidents", "new_vehicle", "grade")
# Large enough to make any 32-bit grade non-negative.
_MAX_GRADE_INCREASE = 2**31


def grade_history(requests: DataFrame) -> DataFrame:
    """Return one row per policy `renewal`, with its starting `carried_grade` and its new `grade`.

    Requests are deduplicated by policy and timestamp, keeping the highest request id, so redeliveries count
    once. The first renewal starts from its declared grade, and each later one from the previous renewal's
    grade. A renewal is `contradicted` if its `declared_grade` differs from its `carried_grade`.
    """
    grouped = INSURANCE.facts(requests).groupBy("policy_id", "requested_at")
    deduplicated_df = grouped.agg(
        *(max_by(name, "request_id").alias(name) for name in ("request_id", *_FIELDS))
    )
    renewals = checkpoint(
        add_history_position(
            checkpoint(deduplicated_df), _POLICY_KEY, ["requested_at"], "renewal"
        )
    )
    facts = _with_known_grades(
        renewals.withColumnRenamed("previous_grade", "declared_grade")
    )
    graded_df = apply_stateful_rules(
        facts,
        INSURANCE.setting("grade"),
        _POLICY_KEY,
        "renewal",
        ("grade", "previous_grade"),
        range(WORST_GRADE + 1),
    )
    return graded_df.selectExpr(
        "request_id",
        "policy_id",
        "int(renewal) AS renewal",
        "int(previous_grade) AS carried_grade",
        "int(grade) AS grade",
        "declared_grade != previous_grade AS contradicted",
        "int(declared_grade) AS declared_grade",
        "requested_at",
    )


def _with_known_grades(renewals: DataFrame) -> DataFrame:
    """Precompute `previous_grade` for first renewals and for renewals that inherit a negative grade.

    A grade can be negative only if the policy started below zero and every renewal since has had accidents.
    Such grades are therefore a running sum, which leaves only non-negative grades to be carried as state.
    """
    accident_increase_sql = (
        f"least({GRADES_PER_ACCIDENT} * accidents, {_MAX_GRADE_INCREASE})"
    )
    increases_df = renewals.selectExpr(
        "*",
        f"if(accidents > 0 AND NOT new_vehicle, {accident_increase_sql}, {_MAX_GRADE_INCREASE}) AS rise",
        "rise + if(renewal = 1, declared_grade, 0) AS level",
    )
    running_sums_df = scan_in_order(
        increases_df,
        ["renewal"],
        _POLICY_KEY,
        sums=["level"],
        sliced=has_skewed_group(renewals, _POLICY_KEY),
    )
    previous_level = col("level_running") - col("rise")
    known_grade = when((col("renewal") == 1) | (previous_level < 0), previous_level)
    return running_sums_df.select(
        *renewals.columns, known_grade.alias("previous_grade")
    )
