"""Jobs that evaluate each request against its rulebook and write the results to `decisions`."""

from pyspark.sql import DataFrame, SparkSession

from fitwright.plans.decisions.requests import advice_requests, policy_requests
from fitwright.rulebooks.aircon import AIRCON
from fitwright.rulebooks.insurance import INSURANCE
from fitwright.rulebooks.renewals import grade_history
from fitwright.rulebooks.rental import RENTAL
from fitwright.rulebooks.roof import ROOF
from fitwright.rulebooks.rulebook import Rulebook
from fitwright.sources.outputs import JobOutput
from fitwright.sources.tables import load_table


def insurance_premiums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price each motor insurance request by engine power, premium grade and accident history."""
    premiums = INSURANCE.decide(policy_requests(spark, data_dir)).selectExpr(
        "request_id",
        "double(base_price) AS base_price",
        "int(grade) AS grade",
        "premium",
    )
    with JobOutput(spark, "insurance_premiums", output_dir) as output:
        return output.write("decisions", premiums)


def policy_grade_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each policy's premium grade across renewals and flag mismatches with the declared grade.

    Writes `grade_history`, which also includes each renewal's timestamp and declared grade.
    """
    with JobOutput(spark, "policy_grade_history", output_dir) as output:
        history = output.write(
            "grade_history",
            grade_history(load_table(spark, data_dir, "policy_requests")),
        )
    return history.drop("declared_grade", "requested_at")


def roof_repair_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate an ordered list of repairs and their total cost for each roof damage report."""
    with JobOutput(spark, "roof_repair_quotes", output_dir) as output:
        return _run_rulebook(output, data_dir, ROOF)


def aircon_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend a capacity, a unit type and whether to use an inverter for each request."""
    with JobOutput(spark, "aircon_recommendations", output_dir) as output:
        return _run_rulebook(output, data_dir, AIRCON)


def rental_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Determine eligibility, deposit and vehicle classes for each rental request."""
    with JobOutput(spark, "rental_decisions", output_dir) as output:
        return _run_rulebook(output, data_dir, RENTAL)


def _run_rulebook(output: JobOutput, data_dir: str, rulebook: Rulebook) -> DataFrame:
    requests = advice_requests(output.spark, data_dir, rulebook.record)
    return output.write("decisions", rulebook.decide(requests).drop(rulebook.record))
