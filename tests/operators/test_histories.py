"""Tests for stateful rules over ordered histories, compared with a sequential reference implementation."""

import random
from datetime import datetime, timedelta

import pytest

from fitwright.operators import histories
from fitwright.operators.histories import apply_stateful_rules, add_history_position
from fitwright.operators.rules import Rule
from fitwright.rulebooks.renewals import grade_history
from fitwright.sources.tables import small_table
from tests.helpers import rows

REQUEST_SCHEMA = """request_id bigint, policy_id bigint, requested_at timestamp_ntz,
              previous_grade int, accidents int, new_vehicle boolean"""
START = datetime(2021, 1, 1)
# Each state transition is one-to-one, so a record's result depends on all preceding records.
CHECK_DIGIT_RULES = [
    Rule(
        "digit",
        lambda r: r.digit >= 0,
        {"after": lambda r: (3 * r.before + r.digit) % 7},
    )
]


def compute_check_digits(spark, records, values=range(7)):
    df = small_table(
        spark, records, "name string, at int, digit int, before int"
    ).selectExpr("*", "0 AS after")
    numbered_df = add_history_position(df.repartition(3), ["name"], ["at"])
    return apply_stateful_rules(
        numbered_df,
        CHECK_DIGIT_RULES,
        ["name"],
        "position",
        ("after", "before"),
        values,
    )


def reference_history(requests):
    deduplicated = {
        (policy_id, requested_at): (request_id, *rest)
        for request_id, policy_id, requested_at, *rest in sorted(
            requests, key=lambda r: r[0]
        )
    }
    result, state_by_policy = [], {}
    for (policy_id, _), (
        request_id,
        declared_grade,
        accidents,
        is_new_vehicle,
    ) in sorted(deduplicated.items()):
        renewal_count, previous_grade = state_by_policy.get(
            policy_id, (0, declared_grade or 0)
        )
        if is_new_vehicle:
            grade = 4
        elif accidents:
            grade = previous_grade + 3 * accidents if accidents > 0 else 0
        else:
            grade = max(1, previous_grade - 1) if previous_grade >= 1 else 0
        grade = min(grade, 12)
        state_by_policy[policy_id] = renewal_count + 1, grade
        result.append(
            (
                request_id,
                policy_id,
                renewal_count + 1,
                previous_grade,
                grade,
                (declared_grade or 0) != previous_grade,
            )
        )
    return sorted(result)


def test_state_propagates_across_nested_chunks(spark, monkeypatch):
    monkeypatch.setattr(histories, "RECORDS_PER_RUN", 4)
    rng, records, expected = random.Random(1), [], []
    for name, length in (
        (None, 150),
        ("a", 1),
        ("b", 4),
        ("c", 5),
        ("d", 16),
        ("e", 17),
    ):
        state = None
        for step in range(length):
            digit = rng.randrange(10)
            state_override = 100 + step if step in (0, 90) else None
            previous_state = state_override or state
            state = (3 * previous_state + digit) % 7
            records.append((name, 10 * step, digit, state_override))
            expected.append((name, 10 * step, digit, previous_state, state, step + 1))
    assert rows(compute_check_digits(spark, records)) == expected


def test_state_outside_allowed_values_fails_job(spark):
    with pytest.raises(Exception, match="none of the listed values"):
        compute_check_digits(
            spark, [("a", 1, 5, 0), ("a", 2, 0, None)], values=range(5)
        ).collect()


def test_grade_history_matches_reference_with_skewed_policy_key(spark, any_group_size):
    rng = random.Random(2)

    def make_request(policy_id, minute, accidents):
        declared_grade = rng.choice([None, -7, 0, 1, 4, 12, 15])
        is_new_vehicle = rng.choice([None, *[False] * 20, True])
        return (
            policy_id,
            START + timedelta(minutes=minute),
            declared_grade,
            accidents,
            is_new_vehicle,
        )

    accident_counts = [None, 0, 0, 0, 0, 0, 0, 1, 1, 2, -1, 2**31 - 1]
    policy_ids = [0] * 750 + rng.choices(range(200), k=750)
    requests = [
        make_request(policy_id, rng.randrange(900), rng.choice(accident_counts))
        for policy_id in policy_ids
    ]
    # This policy's grade stays negative across several chunks of renewals.
    requests += [
        (-1, START + timedelta(minutes=n), -500, int(n < 190), False)
        for n in range(220)
    ]
    requests += [
        (-2, START + timedelta(minutes=n), -(2**31), int(n != 2), False)
        for n in range(4)
    ]
    requests_with_ids = [
        (request_id, *rest)
        for request_id, rest in enumerate(rng.sample(requests, len(requests)))
    ]
    history_df = grade_history(
        small_table(
            spark, requests_with_ids + requests_with_ids[:50], REQUEST_SCHEMA
        ).repartition(4)
    )
    assert rows(history_df.drop("declared_grade", "requested_at")) == reference_history(
        requests_with_ids
    )


def test_empty_input_gives_empty_history(spark):
    assert grade_history(small_table(spark, [], REQUEST_SCHEMA)).collect() == []
