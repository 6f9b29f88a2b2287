"""Exact deduplication through an index of live digests behind cuckoo filters.

The index is a table of buckets. A bucket holds the digests whose leading bits
select it, and one cuckoo filter over them. A batch of digests is sent to the
buckets; a filter miss proves a digest new, a hit is verified against the
bucket's stored digests. A filter that overflows is rebuilt, twice as large,
from the stored digests. Digests can be deleted again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.cuckoo import CuckooFilter
from tidemark.llm.text import documents, text_or_empty, written

# A row with a null digest carries the bucket's filter.
INDEX_SCHEMA = "bucket long, digest binary, keep_id long, group_size long, filter binary"
# Rows of one text are merged into at most so many before they reach the index.
PARTIALS = 8
KEYS_PER_BUCKET = 50_000


def _bucket(digest, buckets: int):
    return F.pmod(F.xxhash64(digest), F.lit(buckets))


def _apply(key, stored: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
    """Apply one bucket's share of a batch: insertions (group_size > 0), then deletions."""
    live: dict[bytes, list[int]] = {}
    seen = None
    for row in stored.itertuples(index=False):
        if row.digest is None:
            seen = CuckooFilter(len(row.filter) // 8, bytes(row.filter))
        else:
            live[bytes(row.digest)] = [row.keep_id, row.group_size]
    if seen is None:
        seen = CuckooFilter.of(live)
    for digest, keep_id, size in sorted(
        zip(map(bytes, batch["digest"]), batch["keep_id"], batch["group_size"], strict=True), key=lambda r: r[2] <= 0
    ):
        known = live.get(digest) if digest in seen else None
        if size <= 0:
            if known:
                del live[digest]
                seen.delete(digest)
        elif known:
            known[0] = max(known[0], keep_id)
            known[1] += size
        else:
            live[digest] = [keep_id, size]
            if not seen.insert(digest):
                seen = CuckooFilter.of(live, 2 * (seen.mask + 1))
    rows = [(key[0], digest, keep, size, None) for digest, (keep, size) in live.items()]
    rows.append((key[0], None, None, None, seen.slots.tobytes()))
    return pd.DataFrame(rows, columns=["bucket", "digest", "keep_id", "group_size", "filter"]).astype(
        {"keep_id": "Int64", "group_size": "Int64"}
    )


def update_index(index: DataFrame | None, batch: DataFrame, buckets: int) -> DataFrame:
    """The index after a batch of ``digest, keep_id, group_size`` rows.

    Insertions of a known digest keep the largest ``keep_id`` and add up the
    sizes; a row with ``group_size`` 0 deletes its digest (unknown ones are
    ignored). ``buckets`` must stay the same over the life of an index.
    """
    if index is None:
        index = batch.sparkSession.createDataFrame([], INDEX_SCHEMA)
    batch = batch.select(_bucket(F.col("digest"), buckets).alias("bucket"), "digest", "keep_id", "group_size")
    return index.groupBy("bucket").cogroup(batch.groupBy("bucket")).applyInPandas(_apply, INDEX_SCHEMA)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are compared whole and unchanged; null counts as empty. Of equal
    texts the row with the largest id stays. Rows that repeat an id and its
    text share the verdict of that id. Other columns are ignored; an empty
    table gives an empty result.
    """
    digests = written(docs.select(F.col(id_col).alias("doc_id"), F.sha2(text_or_empty(text_col), 256).alias("text_sha256")))
    partial = digests.groupBy(F.unhex("text_sha256").alias("digest"), F.pmod("doc_id", F.lit(PARTIALS)).alias("part")).agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), digests.count() // KEYS_PER_BUCKET)
    index = update_index(None, partial, buckets)
    live = index.where(F.col("digest").isNotNull()).select(
        F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "group_size"
    )
    return digests.join(live, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def deduplicate(docs: DataFrame) -> DataFrame:
    """The documents that :func:`exact_duplicates` keeps, with all their columns.

    A row without an id stays only if no row with an id has its text; of
    several such rows with one text one stays.
    """
    known, unnamed = docs.where("doc_id is not null"), docs.where("doc_id is null")
    kept = exact_duplicates(known).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    named = known.join(kept, known["doc_id"] == kept["_kept_id"], "left_semi")
    if unnamed.isEmpty():
        return named
    digest = F.sha2(text_or_empty("text"), 256).alias("_digest")
    single = unnamed.select("*", digest).dropDuplicates(["_digest"])
    return named.unionByName(single.join(known.select(digest), "_digest", "left_anti").drop("_digest"))


def document_duplicates(spark, source_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which copy stays."""
    return exact_duplicates(documents(spark, source_dir))
