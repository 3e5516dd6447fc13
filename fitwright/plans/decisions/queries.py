"""Rulebook audits and alternative rule evaluation strategies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from fitwright.operators.frames import union_with_label
from fitwright.operators.rules import (
    Rule,
    apply_rules,
    apply_rules_until_stable,
    add_first_match,
    compute_rule_coverage,
    rule_exists,
    rule_forall,
)
from fitwright.plans.decisions.requests import advice_requests, policy_requests
from fitwright.rulebooks.aircon import AIRCON
from fitwright.rulebooks.insurance import INSURANCE
from fitwright.rulebooks.rental import RENTAL
from fitwright.rulebooks.roof import ROOF, has_leak_at
from fitwright.sources.records import conform_to_schema
from fitwright.sources.tables import load_table

URGENT_REPAIR_RULES = (
    Rule("flashing work", lambda r: has_leak_at(r, "chimney")),
    Rule(
        "replace tiles",
        lambda r: has_leak_at(r, "middle") & (r.missing_tiles > 0),
        priority=5,
    ),
    Rule(
        "replace gutters",
        lambda r: has_leak_at(r, "wall", "edge") & r.rusty_gutters,
        priority=5,
    ),
    Rule(
        "inspect roof",
        lambda r: has_leak_at(r, "middle") & (r.missing_tiles == 0) & ~r.sagging,
    ),
    Rule("replace roof", lambda r: has_leak_at(r, "middle") & r.sagging, priority=11),
)


def insurance_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that each of the 22 insurance rules fires on."""
    return compute_rule_coverage(
        INSURANCE.facts(policy_requests(spark, data_dir)), INSURANCE.rules
    )


def advice_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that each of the 25 roof, air conditioner and rental rules fires on."""
    coverage = {
        rulebook.record: compute_rule_coverage(
            rulebook.facts(advice_requests(spark, data_dir, rulebook.record)),
            rulebook.rules,
        )
        for rulebook in (ROOF, AIRCON, RENTAL)
    }
    return union_with_label(coverage, "kind")


def insurance_rules_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which requests would have their grade factor applied twice if the price rules ran to a fixed point.

    This happens when a multiplied price exactly equals another tariff.
    """
    rules = INSURANCE.setting("base_price")
    single_pass = apply_rules(INSURANCE.facts(policy_requests(spark, data_dir)), rules)
    reset_facts = INSURANCE.facts(
        single_pass.withColumnRenamed("base_price", "once_price")
    )
    return apply_rules_until_stable(reset_facts, rules).selectExpr(
        "request_id",
        "double(base_price) AS stable_price",
        "firings - 1 AS factor_firings",
        "double(once_price) AS once_price",
    )


def rule_loop_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect requests for which the inverter or deposit rules would loop indefinitely."""
    aircon_facts = AIRCON.facts(advice_requests(spark, data_dir, "aircon"))
    rental_facts = RENTAL.facts(advice_requests(spark, data_dir, "rental"))
    with_eligibility = apply_rules(rental_facts, RENTAL.setting("eligible"))
    results = {
        "aircon": apply_rules_until_stable(aircon_facts, AIRCON.setting("inverter")),
        "rental": apply_rules_until_stable(
            with_eligibility, RENTAL.setting("needs_deposit", "deposit")
        ),
    }
    columns = ["firings", "last_rule", "settled"]
    projected = {
        kind: result.select("request_id", *columns) for kind, result in results.items()
    }
    return union_with_label(projected, "kind").select("request_id", "kind", *columns)


def rule_priority_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most urgent repair for each roof report, using the highest-priority matching rule."""
    reports = ROOF.facts(advice_requests(spark, data_dir, "roof"))
    return add_first_match(reports, URGENT_REPAIR_RULES).selectExpr(
        "request_id", "first_rule AS first_work", "priority", "n_matching"
    )


def rule_exists_forall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per applicant whether any rental request is from a licensed 40-year-old and whether all are licensed.

    Rows are deduplicated by request and partially aggregated map-side, so a skewed key, such as a
    fleet applicant with a large share of the requests, never sends all its rows to one task.
    """
    requests = load_table(spark, data_dir, "advice_requests").where(
        "applicant_id IS NOT NULL"
    )
    facts = conform_to_schema(requests, RENTAL.inputs, record=RENTAL.record)
    is_rental = col("kind") == "rental"
    is_licensed = col("has_licence")
    return (
        facts.select("request_id", "applicant_id", "kind", "has_licence", "age")
        .distinct()
        .groupBy("applicant_id")
        .agg(
            count_if(is_rental).alias("n_rentals"),
            rule_exists(is_licensed & (col("age") == 40), among=is_rental).alias(
                "any_aged_40"
            ),
            rule_forall(is_licensed, among=is_rental).alias("all_licensed"),
        )
    )
