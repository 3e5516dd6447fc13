"""Check that every plan with a reference SQL statement returns the same result as that statement."""

import pytest

from fitwright.operators import joins, ordering, selection
from fitwright.plans import get_plan_catalog, get_sql_statements
from tests.helpers import assert_same_table, run_sql

PLANS = get_plan_catalog()
STATEMENTS = get_sql_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_plan_matches_reference_sql(spark, any_data_dir, name):
    assert_same_table(
        PLANS[name](spark, any_data_dir), run_sql(STATEMENTS[name], any_data_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "outlier_rows",
        "prepare_fit_then_apply",
        "best_thresholds",
        "gaussian_bayes_posteriors",
    ],
)
def test_plan_matches_reference_sql_on_large_table_code_paths(
    spark, data_dir, name, many_slices, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    monkeypatch.setattr(ordering, "GROUP_ROWS", (0, 0))
    monkeypatch.setattr(selection, "EXACT_BUCKET_ROWS", 5)
    monkeypatch.setattr(selection, "SUBDIVISIONS", 16)
    assert_same_table(PLANS[name](spark, data_dir), run_sql(STATEMENTS[name], data_dir))
