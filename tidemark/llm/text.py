"""Text conventions and written intermediate tables shared by the corpus jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

# A word is a maximal run of characters other than ASCII white space.
SPACE_CHARS = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE_CHARS}]+"


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared folder and continue from the copy.

    Later plans start from the files, survive lost executors, and see the
    table's true size when Spark chooses between broadcast and shuffle joins.
    """
    path = f"{checkpoint_root(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def id_or_text_hash(docs: DataFrame) -> Column:
    """A document's id; for one without, a hash of its text that lies above usual ids."""
    return F.coalesce(docs["doc_id"], F.lit(2**62) + F.shiftrightunsigned(F.xxhash64(docs["text"]), 2))


def word_count(text: Column) -> Column:
    """Number of words; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def documents(spark, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
