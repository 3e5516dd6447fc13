"""Motor insurance rules: the tariff by engine power, a multiplier for last year's grade, and the new grade.

The base price is a decimal so that the rules can compare it with a tariff exactly.
"""

from decimal import Decimal

from pyspark.sql import Column

from fitwright.operators.rules import Record, Rule
from fitwright.rulebooks.rulebook import Rulebook
from fitwright.sources.records import Field

# Tariff per engine power band, keyed by the band's inclusive upper bound in kW.
TARIFFS = {40: 10000, 50: 11000, 75: 15000, None: 25000}
# Tariff multiplier by last year's premium grade. Grade 4 is neutral.
GRADE_FACTORS = {
    1: "0.85",
    2: "0.9",
    3: "0.95",
    5: "1.1",
    6: "1.3",
    7: "1.5",
    8: "1.7",
    9: "1.9",
    10: "2.1",
    11: "2.3",
    12: "2.5",
}
NEUTRAL_GRADE = 4
WORST_GRADE = 12
GRADES_PER_ACCIDENT = 3


def _tariff_rule(name: str, max_power: int | None, tariff: int) -> Rule:
    def matches(r: Record) -> Column:
        return (r.base_price == 0) & (max_power is None or r.engine_power <= max_power)

    return Rule(name, matches, {"base_price": tariff}, group="tariff")


def _factor_rule(name: str, grade: int, factor: str) -> Rule:
    return Rule(
        name,
        lambda r: (r.previous_grade == grade) & r.base_price.isin(*TARIFFS.values()),
        {"base_price": lambda r: r.base_price * Decimal(factor)},
        group="factor",
    )


INSURANCE = Rulebook(
    inputs=[
        Field("engine_power", "bigint", 0),
        Field("previous_grade", "bigint", 0),
        Field("accidents", "bigint", 0),
        Field("new_vehicle", "boolean", False),
    ],
    outputs=[
        Field("base_price", "decimal(12,2)", 0),
        Field("grade", "bigint", 0),
        Field("premium", "double", 0),
    ],
    rules=[
        *(_tariff_rule(name, *band) for name, band in zip("1234", TARIFFS.items())),
        *(
            _factor_rule(f"5{letter}", *entry)
            for letter, entry in zip("abcdefghijk", GRADE_FACTORS.items())
        ),
        Rule("7", lambda r: r.new_vehicle, {"grade": NEUTRAL_GRADE}, group="grade"),
        Rule(
            "8",
            lambda r: (r.accidents == 0) & (r.previous_grade > 1),
            {"grade": lambda r: r.previous_grade - 1},
            group="grade",
        ),
        Rule(
            "8a",
            lambda r: (r.accidents == 0) & (r.previous_grade == 1),
            {"grade": 1},
            group="grade",
        ),
        Rule(
            "9",
            lambda r: r.accidents > 0,
            {"grade": lambda r: r.previous_grade + GRADES_PER_ACCIDENT * r.accidents},
            group="grade",
        ),
        Rule("9a", lambda r: r.grade > WORST_GRADE, {"grade": WORST_GRADE}),
        Rule(
            "10",
            lambda r: r.grade <= NEUTRAL_GRADE,
            {"premium": lambda r: r.base_price * (0.8 + 0.05 * r.grade)},
            group="premium",
        ),
        Rule(
            "11",
            lambda r: r.grade > NEUTRAL_GRADE,
            {"premium": lambda r: r.base_price * (0.2 + 0.1 * r.grade)},
            group="premium",
        ),
    ],
)
