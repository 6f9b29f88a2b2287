"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, fp string"
LONG = " ".join(f"word{i * i % 977}" for i in range(30_000))
TEXTS = [
    None, "", " \t\n", "one", "Two words", "a a a a a a", "same text here now", "same text here now", "SAME text here now",
    "line\nline\nother\n\nline", "x  y\n\nz | # $$", "Ünï çödé «text» 漢字 🙂 it's", "tail ", LONG, LONG + " end", "one two three one two three four",
]


def docs(spark: SparkSession, texts: list[str | None] = TEXTS, sources: tuple = ("b", "a", None, "")) -> DataFrame:
    """Documents with ids from 0 and extra columns whose names the jobs use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "en", sources[i % len(sources)], None, "x", None, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
