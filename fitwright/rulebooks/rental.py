"""Car rental rules: eligibility, deposit and allowed vehicle classes.

Rule 6 still matches after it has fired, so iterating the rules to a fixed point never converges.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import size

from fitwright.operators.rules import Record, Rule
from fitwright.rulebooks.rulebook import Rulebook
from fitwright.sources.records import Field


def _vehicle_classes_rule(
    name: str, when: Callable[[Record], Column], class_codes: str
) -> Rule:
    return Rule(
        name,
        lambda r: r.eligible & (size(r.vehicle_classes) == 0) & when(r),
        {"vehicle_classes": list(class_codes)},
        group="classes",
    )


RENTAL = Rulebook(
    record="rental",
    inputs=[
        Field("has_licence", "boolean", False),
        Field("age", "int", 0),
        Field("licence_years", "double", 0),
    ],
    outputs=[
        Field("eligible", "boolean", True),
        Field("needs_deposit", "boolean", False),
        Field("deposit", "double", 0),
        Field("vehicle_classes", "array<string>", []),
    ],
    rules=[
        Rule(
            "1",
            lambda r: r.eligible & ~r.has_licence,
            {"eligible": False},
            group="refusal",
        ),
        Rule(
            "2",
            lambda r: r.eligible & ((r.age < 19) | (r.licence_years < 1)),
            {"eligible": False},
            group="refusal",
        ),
        Rule(
            "4",
            lambda r: r.eligible & (r.licence_years < 5) & ~r.needs_deposit,
            {"needs_deposit": True},
        ),
        Rule(
            "5",
            lambda r: r.needs_deposit & (r.licence_years <= 3) & (r.deposit == 0),
            {"deposit": 50},
            group="deposit",
        ),
        Rule(
            "6",
            lambda r: r.needs_deposit & (r.licence_years > 3),
            {"deposit": 30},
            group="deposit",
        ),
        _vehicle_classes_rule("7", lambda r: r.licence_years <= 2, "AB"),
        _vehicle_classes_rule("8", lambda r: r.licence_years < 5, "ABCD"),
        _vehicle_classes_rule("9", lambda r: r.licence_years >= 5, "ABCDEF"),
    ],
)
