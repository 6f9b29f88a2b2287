"""Materialised tables: write once to the shared folder, then read back.

Tables that feed several later jobs (clean tables, the feature store) are
written as parquet and read back, which cuts the lineage. Jobs that share a
folder find its finished tables there instead of computing them again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

# Bytes of a table's files whose rows a task can hold while it counts or sums them.
TASK_BYTES = 8 << 20


def located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark writes to."""
    fs, hadoop_path = located(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = located(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """A parquet folder is complete once its job commit wrote ``_SUCCESS``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a written table, keeping the column order and types of ``like``."""
    if like is None:
        return spark.read.parquet(path)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def file_bytes(rows: DataFrame) -> int:
    """Size of the files that ``rows`` are read from; 0 if they come from none."""
    jvm, conf = rows.sparkSession.sparkContext._jvm, rows.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in rows.inputFiles()]
    return sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys``, with a partition for every ``TASK_BYTES`` of their files.

    A session's number of shuffle partitions doesn't grow with the table, so
    the tasks of a large table would run out of memory and spill.
    """
    wanted = -(-file_bytes(rows) // TASK_BYTES)
    if wanted < 2:
        return rows.repartition(*keys)
    return rows.repartition(max(wanted, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def materialise(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the table at ``path``, building and writing it first if absent.

    A half-written folder from a stopped run has no ``_SUCCESS`` marker and
    is overwritten.
    """
    df = build()
    if not is_complete(spark, path):
        write_parquet(df, path, partition_by)
    return read_parquet(spark, path, like=df)
