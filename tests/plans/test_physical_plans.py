"""Test that Parquet scans use predicate pushdown and column pruning, and that row-wise plans do not shuffle."""

import re

import pytest

from fitwright.plans import get_plan_catalog
from tests.helpers import physical_plan

PLANS = get_plan_catalog()


@pytest.mark.parametrize(
    ("name", "pushed_filter", "columns"),
    [
        (
            "regression_diagnostics",
            "EqualTo(student,No)",
            {"account_id", "income", "rating", "student", "balance"},
        ),
        (
            "regression_per_model",
            "IsNotNull(car_model)",
            {"car_model", "mileage", "price"},
        ),
        ("outlier_rows", "IsNotNull(price)", {"ad_id", "car_model", "price"}),
    ],
)
def test_scan_pushes_down_filters_and_prunes_columns(
    spark, data_dir, capsys, name, pushed_filter, columns
):
    PLANS[name](spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert pushed_filter in re.search("PushedFilters: .*", plan)[0]
    assert set(re.findall(r"(\w+):\w", re.search("ReadSchema: .*", plan)[0])) == columns


@pytest.mark.parametrize(
    "name",
    [
        "regression_diagnostics",
        "gaussian_bayes_posteriors",
        "nearest_centre_assignment",
    ],
)
def test_model_scoring_has_no_shuffle_or_python_udf(spark, data_dir, name):
    plan = physical_plan(PLANS[name](spark, data_dir))
    assert not re.search(r"\bExchange|Python|InArrow", plan)
