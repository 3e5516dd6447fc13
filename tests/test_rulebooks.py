"""Tests for the rulebooks using hand-computed cases and boundary values."""

import pytest

from fitwright.rulebooks.aircon import AIRCON
from fitwright.rulebooks.insurance import INSURANCE
from fitwright.rulebooks.rental import RENTAL
from fitwright.rulebooks.roof import ROOF
from fitwright.sources.tables import small_table
from tests.helpers import physical_plan, rows

INSURANCE_CASES = [
    ((50, 4, 3, False), (11000, 12, 15400)),
    ((40, 7, 0, False), (15000, 6, 12000)),
    ((60, 0, 0, True), (15000, 4, 15000)),
    ((75, 1, 0, False), (12750, 1, 10837.5)),
    ((76, 13, -1, False), (25000, 0, 20000)),
    ((41, 2, 2**31 - 1, False), (9900, 12, 13860)),
    ((None, None, None, None), (10000, 0, 8000)),
]
ROOF_CASES = [
    (
        (["middle", "edge"], 40, 50.23, True, False, True),
        (["replace roof", "replace tiles", "replace gutters"], 1882.3),
    ),
    (
        (["wall", "edge", "edge"], 0, 0, False, True, True),
        (["replace gutters", "trim tree"], 350),
    ),
    (
        (["edge", None, "chimney"], 0, 0, False, True, False),
        (["flashing work", "clean gutters", "trim tree"], 120),
    ),
    ((["middle"], None, None, None, None, None), (["inspect roof"], 200)),
    ((["middle", "Chimney"], -3, 0, False, False, False), ([], 0)),
]
AIRCON_CASES = [
    ((62, True, False, None, True), (18000, "portable", True)),
    ((50, False, True, "rarely", True), (9000, "standard", True)),
    ((50, True, True, "Equal", False), (12000, "standard", False)),
    ((74, False, False, "mostly", False), (12000, "window", True)),
    ((75, False, True, "rarely", False), (18000, "standard", False)),
]
RENTAL_CASES = [
    ((True, 25, 2.5), (True, True, 50, list("ABCD"))),
    ((True, 19, 1), (True, True, 50, list("AB"))),
    ((True, 19, 2), (True, True, 50, list("AB"))),
    ((True, 30, 3), (True, True, 50, list("ABCD"))),
    ((True, 30, 4), (True, True, 30, list("ABCD"))),
    ((True, 30, 5), (True, False, 0, list("ABCDEF"))),
    ((True, 18, 2), (False, False, 0, [])),
    ((True, 30, float("nan")), (False, False, 0, [])),
    ((False, 30, 9), (False, False, 0, [])),
]


@pytest.mark.parametrize(
    ("rulebook", "cases"),
    [
        (INSURANCE, INSURANCE_CASES),
        (ROOF, ROOF_CASES),
        (AIRCON, AIRCON_CASES),
        (RENTAL, RENTAL_CASES),
    ],
    ids=["insurance", "roof", "aircon", "rental"],
)
def test_decisions_match_expected_without_shuffles_or_python_udfs(
    spark, rulebook, cases
):
    fields_ddl = ", ".join(f"{field.name}: {field.type}" for field in rulebook.inputs)
    records_df = small_table(
        spark,
        enumerate(inputs for inputs, _ in cases),
        f"id int, given struct<{fields_ddl}>",
    )
    requests_df = (
        records_df.toDF("id", rulebook.record)
        if rulebook.record
        else records_df.select("id", "given.*")
    )
    decisions_df = rulebook.decide(requests_df).select(
        "id", *(field.name for field in rulebook.outputs)
    )
    for (_, *actual), (_, expected) in zip(rows(decisions_df), cases, strict=True):
        assert [
            round(value, 6) if isinstance(value, float) else value for value in actual
        ] == list(expected)
    assert "Exchange" not in physical_plan(
        decisions_df
    ) and "Python" not in physical_plan(decisions_df)
