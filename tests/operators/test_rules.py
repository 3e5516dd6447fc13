"""Test the rule engine's evaluation modes."""

import pytest
from pyspark.sql.functions import col

from fitwright.operators.rules import (
    Rule,
    apply_rules,
    apply_rules_until_stable,
    add_first_match,
    compute_rule_coverage,
    rule_exists,
    rule_forall,
)
from fitwright.sources.tables import small_table
from tests.helpers import rows

HALVE_RULE = Rule("halve", lambda r: r.x % 2 == 0, {"x": lambda r: r.x / 2})
TRIPLE_RULE = Rule(
    "triple", lambda r: (r.x % 2 == 1) & (r.x > 1), {"x": lambda r: 3 * r.x + 1}
)


@pytest.fixture
def numbers(spark):
    return small_table(spark, [(0, None), (1, 1), (6, 6), (8, 8)], "start int, x int")


def test_later_rules_see_earlier_results(numbers):
    assert rows(apply_rules(numbers, [HALVE_RULE, TRIPLE_RULE], trace="fired")) == [
        (0, None, []),
        (1, 1, []),
        (6, 10, ["halve", "triple"]),
        (8, 4, ["halve"]),
    ]


def test_priority_overrides_list_order_and_one_rule_fires_per_group(numbers):
    rules = [
        Rule("small", lambda r: r.x > 0, {"x": lambda r: r.x + 10}, group="bonus"),
        Rule("large", lambda r: r.x > 7, {"x": 100}, priority=1, group="bonus"),
    ]
    assert [x for _, x in rows(apply_rules(numbers, rules))] == [None, 11, 16, 100]
    assert [row[2:] for row in rows(add_first_match(numbers, rules))] == [
        (None, None, 0),
        ("small", 0, 1),
        ("small", 0, 1),
        ("large", 1, 2),
    ]


def test_iteration_stops_when_stable_or_at_max_steps(numbers):
    assert rows(
        apply_rules_until_stable(numbers, [HALVE_RULE, TRIPLE_RULE], max_steps=3)
    ) == [
        (0, None, 0, None, True),
        (1, 1, 0, None, True),
        (6, 5, 3, "halve", False),
        (8, 1, 3, "halve", True),
    ]


def test_coverage_lists_unused_rules(numbers):
    unused_rule = Rule("never", lambda r: r.x < 0)
    assert rows(compute_rule_coverage(numbers, [HALVE_RULE, unused_rule])) == [
        ("halve", 2, 0.5),
        ("never", 0, 0),
    ]


def test_quantifiers_handle_nulls_and_empty_input(numbers):
    is_positive = col("x") > 0
    assert tuple(
        numbers.agg(rule_exists(is_positive), rule_forall(is_positive)).first()
    ) == (True, False)
    assert tuple(
        numbers.limit(0).agg(rule_exists(is_positive), rule_forall(is_positive)).first()
    ) == (False, True)
