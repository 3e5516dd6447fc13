"""A rule set bundled with its input and output schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fitwright.operators.rules import Rule, apply_rules
from fitwright.sources.records import Field, conform_to_schema


@dataclass(frozen=True)
class Rulebook:
    """Rules and the fields they read and write. `record` names the struct column that holds the inputs."""

    inputs: Sequence[Field]
    outputs: Sequence[Field]
    rules: Sequence[Rule]
    record: str | None = None

    def facts(self, requests: DataFrame) -> DataFrame:
        """Conform the requests to the input schema and initialize every output to its default."""
        return conform_to_schema(requests, self.inputs, self.outputs, self.record)

    def decide(self, requests: DataFrame) -> DataFrame:
        """Evaluate each rule once on a batch or streaming DataFrame of requests and add the output columns."""
        evaluated_df = apply_rules(self.facts(requests), self.rules)
        return evaluated_df.select(
            *requests.columns, *(field.name for field in self.outputs)
        )

    def setting(self, *fields: str) -> list[Rule]:
        """Return the rules that set any of the given fields."""
        return [rule for rule in self.rules if rule.then.keys() & set(fields)]
