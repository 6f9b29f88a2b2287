"""A workspace: the raw tables of one source folder and the tables derived from them.

Clean tables and the feature store are written once under the session's
checkpoint folder (``spark.checkpoint.dir``) and shared by every later job in
the session. The folder name is a digest of the source files' names, sizes
and modification times, so changed inputs never reuse stale tables.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root
from tidemark.sources import clean as cleaning
from tidemark.sources.storage import materialise, read_parquet
from tidemark.sources.tables import (
    RAW_TABLES,
    SOURCE_TABLES,
    empty_table,
    read_table,
    table_exists,
    table_path,
)

_CACHE: dict[tuple[str, str], "Workspace"] = {}


def _source_digest(spark: SparkSession, source_dir: str) -> str:
    """Digest of the source files' names, sizes and times, on whatever file system holds them."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    h = hashlib.sha1(fs.makeQualified(folder).toString().encode())
    for name in RAW_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
        files = fs.listStatus(path) if fs.exists(path) else []
        stats = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files)
        h.update(repr((name, stats)).encode())
    return h.hexdigest()[:16]


class Workspace:
    """Raw, clean and derived tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.root = root or f"{checkpoint_root(spark)}/tidemark/{_source_digest(spark, source_dir)}"
        self._memo: dict[str, object] = {}

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str) -> "Workspace":
        """The workspace of the source's present state; changed files get a new one."""
        digest = _source_digest(spark, source_dir)
        key = (spark.sparkContext.applicationId, digest)
        if key not in _CACHE:
            _CACHE[key] = cls(spark, source_dir, f"{checkpoint_root(spark)}/tidemark/{digest}")
        return _CACHE[key]

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def run_folder(self, purpose: str) -> str:
        """A new folder for the side outputs of one run (appends, logs)."""
        return self.path("runs", f"{purpose}-{uuid.uuid4().hex[:12]}")

    def _once(self, key: str, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    # -- raw ------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if not table_exists(self.source_dir, name):
            return empty_table(self.spark, name)
        return read_table(self.spark, self.source_dir, name)

    def given_stage_changes(self) -> DataFrame:
        """The registry's log of stage changes; empty if the source has none."""
        if not table_exists(self.source_dir, "stage_changes"):
            return self.spark.createDataFrame([], "change_id bigint")
        return self.spark.read.parquet(table_path(self.source_dir, "stage_changes"))

    # -- clean ----------------------------------------------------------
    def tagged(self, name: str) -> DataFrame:
        """Distinct rows of a source table with ``copies`` and their ``rule``."""

        def build() -> DataFrame:
            ids = None if name == "accounts" else self.raw("accounts").select("account_id")
            return materialise(
                self.spark,
                self.path("clean", name),
                lambda: cleaning.tag_table(name, self.raw(name), ids),
                partition_by=("rule",),
            )

        return self._once(f"tagged:{name}", build)

    def clean(self, name: str) -> DataFrame:
        tagged = self.tagged(name)
        columns = [c for c in tagged.columns if c not in ("copies", "rule")]
        return tagged.where(F.col("rule") == cleaning.KEEP).select(*columns)

    def tag_all(self) -> None:
        """Materialise the six tagged tables, as concurrent Spark jobs."""
        pending = [n for n in SOURCE_TABLES if f"tagged:{n}" not in self._memo]
        if len(pending) > 1:
            with ThreadPoolExecutor(max_workers=len(pending)) as pool:
                list(pool.map(self.tagged, pending))

    def clean_tables(self) -> dict[str, DataFrame]:
        self.tag_all()
        return {name: self.clean(name) for name in SOURCE_TABLES}

    def quarantine(self, name: str) -> DataFrame:
        tagged = self.tagged(name)
        return tagged.where(F.col("rule") != cleaning.KEEP).drop("copies")

    def removal_counts(self) -> DataFrame:
        self.tag_all()
        parts = [cleaning.removal_counts(name, self.tagged(name)) for name in SOURCE_TABLES]
        return reduce(DataFrame.unionByName, parts)

    # -- calendar and store ------------------------------------------------
    def calendar(self):
        from tidemark.plans.features import calendar_from_usage

        return self._once("calendar", lambda: calendar_from_usage(self.clean("usage_daily")))

    def store(self) -> DataFrame:
        """The materialised feature store, partitioned by reference date."""
        from tidemark.plans.features import build_store

        def build() -> DataFrame:
            cal = self.calendar()
            return materialise(
                self.spark,
                self.path("store"),
                # Range partitions by date then account: each task writes one
                # or two date folders, rows sorted by account within a date.
                lambda: build_store(self.clean_tables(), cal).repartitionByRange("reference_date", "account_id"),
                partition_by=("reference_date",),
            )

        return self._once("store", build)

    def reuse(self, key: str, build):
        """Memoise a driver-side value (calendar, split bounds) for this workspace."""
        return self._once(key, build)

    def materialised(self, name: str, build, partition_by=()) -> DataFrame:
        """A derived table written once under this workspace."""
        return self._once(
            f"table:{name}",
            lambda: materialise(self.spark, self.path("derived", name), build, partition_by),
        )

    def read(self, *parts: str, like: DataFrame | None = None) -> DataFrame:
        return read_parquet(self.spark, self.path(*parts), like)
