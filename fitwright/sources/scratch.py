"""Store intermediate results in the cluster's shared scratch directory, where they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not scratch_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        scratch_dir = tempfile.mkdtemp(prefix="fitwright-")
    if not checkpoint_dir:
        context.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the scratch directory and truncate its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Checkpoint as Parquet so that Spark sees the actual size. Use this for iterative self-joins.

    A regular checkpoint keeps its plan's size estimate, and a join's estimate is the product of its inputs'. The
    estimate's digit count would multiply on every iteration, until computing it takes longer than the query itself.
    """
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
