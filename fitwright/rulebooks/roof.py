"""Roof repair rules: the ordered work items required by a damage report, and their total cost."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import arrays_overlap, concat, lit

from fitwright.operators.rules import Record, Rule
from fitwright.rulebooks.rulebook import Rulebook
from fitwright.sources.records import Field


def has_leak_at(r: Record, *locations: str) -> Column:
    """Return whether the roof report lists a leak at any of the given locations."""
    return arrays_overlap(r.leaks, lit(list(locations))).eqNullSafe(True)


def _repair_rule(
    name: str,
    when: Callable[[Record], Column],
    works: list[str],
    cost: Callable[[Record], Column],
) -> Rule:
    """Build a rule that adds the work items and their cost, unless any of them is already on the quote."""
    return Rule(
        name,
        lambda r: when(r) & ~arrays_overlap(r.works, lit(works)),
        {
            "works": lambda r: concat(r.works, lit(works)),
            "cost": lambda r: r.cost + cost(r),
        },
    )


ROOF = Rulebook(
    record="roof",
    inputs=[
        Field("leaks", "array<string>", []),
        Field("missing_tiles", "bigint", 0),
        Field("area", "double", 0),
        Field("sagging", "boolean", False),
        Field("tree", "boolean", False),
        Field("rusty_gutters", "boolean", False),
    ],
    outputs=[Field("works", "array<string>", []), Field("cost", "double", 0)],
    rules=[
        _repair_rule(
            "2",
            when=lambda r: has_leak_at(r, "middle") & r.sagging,
            works=["replace roof"],
            cost=lambda r: 1000 + 10 * r.area,
        ),
        _repair_rule(
            "3",
            when=lambda r: has_leak_at(r, "middle") & (r.missing_tiles > 0),
            works=["replace tiles"],
            cost=lambda r: 2 * r.missing_tiles,
        ),
        _repair_rule(
            "4",
            when=lambda r: has_leak_at(r, "middle")
            & (r.missing_tiles == 0)
            & ~r.sagging,
            works=["inspect roof"],
            cost=lambda r: 200,
        ),
        _repair_rule(
            "5",
            lambda r: has_leak_at(r, "chimney"),
            works=["flashing work"],
            cost=lambda r: 50,
        ),
        _repair_rule(
            "6",
            when=lambda r: has_leak_at(r, "edge") & r.tree & r.rusty_gutters,
            works=["replace gutters", "trim tree"],
            cost=lambda r: 350,
        ),
        _repair_rule(
            "7",
            when=lambda r: has_leak_at(r, "edge") & r.tree & ~r.rusty_gutters,
            works=["clean gutters", "trim tree"],
            cost=lambda r: 70,
        ),
        _repair_rule(
            "8",
            when=lambda r: has_leak_at(r, "wall", "edge") & r.rusty_gutters,
            works=["replace gutters"],
            cost=lambda r: 300,
        ),
    ],
)
