"""Path utilities for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths under `base_dir` that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, base_dir)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path.suffix(f"/{pattern}")) or []
    ]


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI. A path without a scheme resolves to the cluster's default file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()
