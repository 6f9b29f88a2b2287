"""Numbers handed out once, and tables that several runs can append to at a time.

A number is taken by creating a file of that name, which succeeds for one caller
only. An entry of a table has such a number and a folder of its own, so runs
that append together neither lose nor repeat rows.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.storage import located, path_exists, read_parquet, write_parquet


def _created(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it is there already."""
    fs, hadoop_path = located(spark, path)
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system looks and then writes; the operating system does both at once.
        try:
            os.close(os.open(fs.makeQualified(hadoop_path).toUri().getPath(), os.O_CREAT | os.O_EXCL))
            return True
        except FileExistsError:
            return False
    try:
        fs.create(hadoop_path, False).close()
        return True
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise


def claim(spark: SparkSession, folder: str, first: int = 0) -> int:
    """The next free number of ``folder``, at least ``first``, for this caller alone."""
    fs, path = located(spark, folder)
    fs.mkdirs(path)
    taken = [int(status.getPath().getName()) for status in fs.listStatus(path)]
    number = max([first, *(n + 1 for n in taken)])
    while not _created(spark, f"{folder}/{number}"):
        number += 1
    return number


def claim_entry(spark: SparkSession, table: str) -> int:
    """The number of a new entry of a table folder."""
    return claim(spark, f"{table.rstrip('/')}/_taken")


def write_entry(rows: DataFrame, table: str, entry: int) -> None:
    write_parquet(rows, f"{table.rstrip('/')}/entry={entry}", mode="errorifexists")


def read_entries(spark: SparkSession, table: str, like: DataFrame) -> DataFrame:
    """All entries of a table folder; none if nothing was appended yet."""
    fs, path = located(spark, table)
    if not path_exists(spark, table) or not any(s.getPath().getName().startswith("entry=") for s in fs.listStatus(path)):
        return like.limit(0)
    return read_parquet(spark, table, like=like)
