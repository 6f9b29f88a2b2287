"""Loading fact tables into month-partitioned parquet.

A reload of some months replaces exactly those month folders (dynamic
partition overwrite), so reruns are idempotent and other months are never
touched. Rows are range-partitioned by (month, account) first: every task
writes one or two month folders and no month is forced into a single task.
Readers that ask for a date range only list the month folders they need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = "month"


def write_by_month(df: DataFrame, date_column: str, path: str, key: str = "account_id") -> None:
    """Write ``df`` partitioned by the calendar month of ``date_column``."""
    staged = df.withColumn(MONTH, F.date_format(F.col(date_column), "yyyy-MM")).repartitionByRange(MONTH, key)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(path)
    )


def read_months(
    spark: SparkSession, path: str, like: DataFrame, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Read a month-partitioned table, pruning to the months overlapping [first, last]."""
    schema = T.StructType([*like.schema.fields, T.StructField(MONTH, T.StringType())])
    df = spark.read.schema(schema).parquet(path)
    if first is not None:
        df = df.where(F.col(MONTH) >= first.strftime("%Y-%m"))
    if last is not None:
        df = df.where(F.col(MONTH) <= last.strftime("%Y-%m"))
    return df.select(*like.columns)
