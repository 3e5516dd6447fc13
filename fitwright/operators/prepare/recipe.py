"""A pipeline of fitted preparation steps that can be saved and applied identically to new data."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self, get_args

from pyspark.sql import DataFrame, SparkSession

from fitwright.operators.joins import LevelTable
from fitwright.operators.prepare.discretize import Bins
from fitwright.operators.prepare.encode import Codes
from fitwright.operators.prepare.impute import FillNumbers, FillText
from fitwright.operators.prepare.scale import Scale, ScaleVectors
from fitwright.operators.prepare.winsorize import Clamp
from fitwright.sources.parameters import load_parameters, save_parameters

Step = FillNumbers | FillText | Clamp | Scale | ScaleVectors | Bins | Codes

_STEP_KINDS = {step_cls.__name__: step_cls for step_cls in get_args(Step)}


@dataclass(frozen=True)
class Recipe:
    """A sequence of fitted preparation steps, applied in order without refitting."""

    steps: Sequence[Step]

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply all steps in order to a batch or streaming DataFrame."""
        for step in self.steps:
            df = step.apply(df)
        return df

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the steps to a new directory. Level lookup tables can be large, so they are written separately."""
        rows = []
        for index, step in enumerate(self.steps):
            if isinstance(step, Codes):
                step.levels.table.write.parquet(f"{path}/levels-{index}")
            params = (
                {"columns": step.columns} if isinstance(step, Codes) else asdict(step)
            )
            rows.append((type(step).__name__, params))
        save_parameters(spark, f"{path}/steps", rows)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a recipe written by `save`."""
        steps = []
        for index, (class_name, params) in enumerate(
            load_parameters(spark, f"{path}/steps")
        ):
            if class_name == Codes.__name__:
                levels_df = spark.read.parquet(f"{path}/levels-{index}")
                params["levels"] = LevelTable.measure(levels_df)
            steps.append(_STEP_KINDS[class_name](**params))
        return cls(steps)
