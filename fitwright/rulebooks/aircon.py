"""Air conditioner rules: capacity, unit type and whether an inverter is needed.

Rules 11a and 12 conflict for rare use at low temperatures. In a single pass the later rule takes
precedence; when iterated to a fixed point, they never converge.
"""

from collections.abc import Callable

from pyspark.sql import Column

from fitwright.operators.rules import Record, Rule
from fitwright.rulebooks.rulebook import Rulebook
from fitwright.sources.records import Field


def _capacity_rule(name: str, when: Callable[[Record], Column], btu: int) -> Rule:
    return Rule(
        name, lambda r: (r.capacity == 0) & when(r), {"capacity": btu}, group="capacity"
    )


def _substitution_rule(
    name: str, when: Callable[[Record], Column], unit_type: str
) -> Rule:
    return Rule(
        name,
        lambda r: (r.unit_type == "standard") & ~r.can_install & when(r),
        {"unit_type": unit_type},
        group="unit",
    )


AIRCON = Rulebook(
    record="aircon",
    inputs=[
        Field("area", "int", 0),
        Field("several_rooms", "boolean", False),
        Field("can_install", "boolean", False),
        Field("usage_level", "string"),
        Field("low_temperature", "boolean", False),
    ],
    outputs=[
        Field("capacity", "int", 0),
        Field("unit_type", "string", "standard"),
        Field("inverter", "boolean", False),
    ],
    rules=[
        _capacity_rule("4", lambda r: (r.area <= 50) & ~r.several_rooms, 9000),
        _capacity_rule("5", lambda r: r.area <= 50, 12000),
        _capacity_rule("6", lambda r: (r.area < 75) & ~r.several_rooms, 12000),
        _capacity_rule("7", lambda r: r.area < 75, 18000),
        _capacity_rule("8", lambda r: r.area >= 75, 18000),
        _substitution_rule("9", lambda r: r.several_rooms, "portable"),
        _substitution_rule("10", lambda r: ~r.several_rooms, "window"),
        Rule(
            "11",
            lambda r: r.usage_level.isin("equal", "mostly") & ~r.inverter,
            {"inverter": True},
        ),
        Rule(
            "11a",
            lambda r: (r.usage_level == "rarely") & r.inverter,
            {"inverter": False},
        ),
        Rule("12", lambda r: r.low_temperature & ~r.inverter, {"inverter": True}),
    ],
)
