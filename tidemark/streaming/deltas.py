"""Exactly-once keyed tables fed by a stream.

Each micro-batch writes its partial result to ``<table>/deltas/epoch=<id>``,
overwriting that folder, so a batch replayed after a restart replaces its
own earlier attempt; the streaming checkpoint records which batches are done.
The keyed table is the fold of the deltas (merge on read) with a reducer
that maps the delta schema to itself. Compaction writes the fold of every
epoch up to ``n`` to ``<table>/bases/upto=<n>``; readers take the newest
complete base and only the epochs after it, so read cost stays bounded
however long the stream runs. Nothing is deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources.storage import is_complete, is_folder, located, path_exists
from tidemark.sources.tables import SCHEMAS, table_path

Reducer = Callable[[DataFrame], DataFrame]
# Bytes of a stream's files for each partition of its state.
STATE_PARTITION_BYTES = 8 << 20
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # All partitions of an executor share one limit.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def stream_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Path a file stream can watch: the table folder, or a glob naming its single file."""
    path = table_path(source_dir, name)
    return path if is_folder(spark, path) else path[:-1] + f"[{path[-1]}]"


def read_stream(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, source_dir, name))


def state_session(spark: SparkSession, source_dir: str, name: str) -> SparkSession:
    """A session for a stream that keeps state for much of a table.

    The state lies on the executors' disks, in partitions that suit the size of
    the table. A stream keeps both settings for as long as its checkpoint lives.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    for key, value in STATE_ON_DISK.items():
        session.conf.set(key, value)
    fs, path = located(spark, table_path(source_dir, name))
    wanted = -(-fs.getContentSummary(path).getLength() // STATE_PARTITION_BYTES)
    if wanted > int(session.conf.get("spark.sql.shuffle.partitions")):
        session.conf.set("spark.sql.shuffle.partitions", wanted)
    return session


def run_to_deltas(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    to_delta: Callable[[DataFrame], DataFrame],
    output_mode: str = "append",
) -> None:
    """Process everything available now, one delta folder per micro-batch."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        to_delta(batch).write.mode("overwrite").parquet(f"{table_dir}/deltas/epoch={epoch_id}")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _listing(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the complete ``<prefix>=n`` folders under ``folder``."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(path):
        match = re.fullmatch(rf"{prefix}=(\d+)", status.getPath().getName())
        if match and is_complete(spark, status.getPath().toString()):
            out.append(int(match.group(1)))
    return sorted(out)


def _empty(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_deltas(spark: SparkSession, table_dir: str, schema: T.StructType | str) -> DataFrame:
    """The newest complete base and the committed epochs after it."""
    empty = _empty(spark, schema)
    bases = _listing(spark, f"{table_dir}/bases", "upto")
    parts = []
    upto = -1
    if bases:
        upto = bases[-1]
        parts.append(spark.read.schema(empty.schema).parquet(f"{table_dir}/bases/upto={upto}"))
    epochs = [e for e in _listing(spark, f"{table_dir}/deltas", "epoch") if e > upto]
    if epochs:
        deltas = spark.read.schema(empty.schema).option("basePath", f"{table_dir}/deltas").parquet(
            *[f"{table_dir}/deltas/epoch={e}" for e in epochs]
        )
        parts.append(deltas.select(*empty.columns))
    out = empty
    for part in parts:
        out = out.unionByName(part.select(*empty.columns))
    return out


def compact(
    spark: SparkSession, table_dir: str, schema: T.StructType | str, reducer: Reducer, min_epochs: int = 20
) -> bool:
    """Fold the base and the epochs after it into a new base once enough epochs piled up."""
    bases = _listing(spark, f"{table_dir}/bases", "upto")
    upto = bases[-1] if bases else -1
    pending = [e for e in _listing(spark, f"{table_dir}/deltas", "epoch") if e > upto]
    if len(pending) < min_epochs:
        return False
    folded = reducer(read_deltas(spark, table_dir, schema))
    folded.write.mode("overwrite").parquet(f"{table_dir}/bases/upto={pending[-1]}")
    return True

