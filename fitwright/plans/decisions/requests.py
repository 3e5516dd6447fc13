"""Loaders that deduplicate the request feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitwright.rulebooks.insurance import INSURANCE
from fitwright.sources.tables import load_table


def policy_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated insurance requests. Duplicates are exact copies, so a hash aggregate removes them."""
    fields = [field.name for field in INSURANCE.inputs]
    return (
        load_table(spark, data_dir, "policy_requests")
        .select("request_id", *fields)
        .distinct()
    )


def advice_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Load deduplicated requests of the given `kind`, with the struct column holding their record."""
    requests = load_table(spark, data_dir, "advice_requests").where(col("kind") == kind)
    return requests.select("request_id", kind).distinct()
