"""Apply rulebooks to request streams that contain duplicate and out-of-order rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from fitwright.rulebooks.aircon import AIRCON
from fitwright.rulebooks.insurance import INSURANCE
from fitwright.rulebooks.rental import RENTAL
from fitwright.rulebooks.roof import ROOF
from fitwright.streaming.sinks import StreamConfig
from fitwright.streaming.upserts import UpsertTable

# Output fields for each request kind, written as `<kind>_<output>` columns.
_RULEBOOK_OUTPUTS = (
    (ROOF, ["cost"]),
    (AIRCON, ["capacity"]),
    (RENTAL, ["eligible", "deposit"]),
)


def premium_table(folder: StreamConfig) -> UpsertTable:
    """Return the upsert table holding the grade and premium from each policy's latest request."""
    return UpsertTable(folder, ["policy_id"], newest_by=["requested_at", "request_id"])


def keep_premiums_current(requests: DataFrame, folder: StreamConfig) -> StreamingQuery:
    """Price each insurance request and upsert the result into `premium_table`, keyed by policy."""
    premiums_df = INSURANCE.decide(requests).selectExpr(
        "policy_id", "request_id", "int(grade) AS grade", "premium", "requested_at"
    )
    return premium_table(folder).follow(premiums_df)


def answer_advice_requests(requests: DataFrame, folder: StreamConfig) -> StreamingQuery:
    """Append one decision per roof, air conditioner or rental request, deduplicated by request ID.

    Duplicates can arrive arbitrarily late, so the state store retains every request ID on disk.
    """
    decisions_df = requests
    for rulebook, outputs in _RULEBOOK_OUTPUTS:
        kind = rulebook.record
        output_exprs = (
            when(col("kind") == kind, col(name)).alias(f"{kind}_{name}")
            for name in outputs
        )
        decisions_df = rulebook.decide(decisions_df).select(
            *decisions_df.columns, *output_exprs
        )
    output_columns = [
        name for name in decisions_df.columns if name not in requests.columns
    ]
    return folder.append(
        decisions_df.select("request_id", "kind", *output_columns).dropDuplicates(
            ["request_id"]
        )
    )
