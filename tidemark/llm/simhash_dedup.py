"""Near-duplicate detection on SimHash fingerprints with covering hash tables.

Every bit position gets a nonzero vector of ``radius + 1`` bits. For each
nonzero vector v there is a table keyed by the positions whose vector has odd
overlap with v. Any ``radius`` positions leave some v that overlaps none of
them oddly, so two fingerprints that differ there have equal keys in that
table: no pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.text import documents, id_or_text_hash, text_or_empty, written

BITS = 64
# Larger groups of equal keys are split by further key bits before a task compares them.
GROUP_LIMIT = 20_000
# Bits set in each byte value, most significant first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """Majority of the XXH64 hashes of a text's word shingles, bit by bit.

    A-Z are lowered. A text with fewer words than a shingle counts as one
    shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], seed) for s, e in zip(starts, ends[shingle - 1 :].tolist(), strict=True)], ">u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fp`` (the fingerprint as a signed long) of every whole text."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.fromiter((fingerprint(t, shingle) for t in batch), np.uint64, len(batch)).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), of(text_or_empty(text_col)).alias("fp"))


def covering_masks(radius: int) -> list[int]:
    """The bit masks of the covering tables, 2 ** (radius + 1) - 1 of them."""
    vectors = range(1, 2 ** (radius + 1))
    place = [1 + i % len(vectors) for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (place[i] & v).bit_count() % 2) for v in vectors]


def finer_masks(mask: int, radius: int) -> list[int]:
    """Masks that add one of ``radius + 1`` parts of the free bits: one part has no difference."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    return [mask | sum(1 << i for i in free[part :: radius + 1]) for part in range(radius + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def spanning_links(fps: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Index pairs within ``radius`` bits that connect whatever any such pair connects.

    Walks from fingerprint to fingerprint and leaves out what is connected
    already, so that a dense group yields one link per member.
    """
    links, rest = [], np.arange(len(fps))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(fps[rest] ^ fps[at]) <= radius
            found = rest[near]
            links += [(int(at), int(x)) for x in found]
            queue += found.tolist()
            rest = rest[~near]
    return links


def _links_in_groups(groups: DataFrame, radius: int) -> DataFrame:
    """Links inside each row's ``members`` (an array of fingerprint and node)."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for fps, nodes in zip(batch["fps"], batch["nodes"], strict=True):
                nodes = np.asarray(nodes)
                found += [(nodes[i], nodes[j]) for i, j in spanning_links(np.asarray(fps, np.int64).view(np.uint64), radius)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return groups.select(F.col("members.fp").alias("fps"), F.col("members.node").alias("nodes")).mapInPandas(link, "a long, b long")


def near_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` between the nodes of distinct fingerprints (``fp, node``).

    They connect exactly what all pairs within ``radius`` bits would connect.
    """
    member = F.struct("fp", "node")
    masks = covering_masks(radius)
    keyed = nodes.select("fp", "node", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    found = None
    while True:
        keyed = keyed.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = written(
            keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n"), F.min(member).alias("low"), F.max(member).alias("high"))
            .where("n > 1")
        )
        pairs = sizes.where("n = 2").where(F.bit_count(F.col("low.fp").bitwiseXOR(F.col("high.fp"))) <= radius)
        groups = (
            keyed.join(sizes.where(f"n > 2 and n <= {GROUP_LIMIT}").select("mask", "key"), ["mask", "key"])
            .groupBy("mask", "key").agg(F.collect_list(member).alias("members"))
        )
        links = pairs.select(F.col("low.node").alias("a"), F.col("high.node").alias("b")).unionByName(_links_in_groups(groups, radius))
        found = links if found is None else found.unionByName(links)
        large = sizes.where(f"n > {GROUP_LIMIT}").select("mask", "key")
        if large.isEmpty():
            return found
        finer = {m: finer_masks(m, radius) for m in masks}
        table = F.create_map(*[x for m, more in finer.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(f)) for f in more]))])
        keyed = keyed.join(large, ["mask", "key"]).select("fp", "node", F.explode(table[F.col("mask")]).alias("mask"))
        masks = sorted({f for more in finer.values() for f in more})


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    the component is named by the smallest id that links reach. Null and empty
    texts have fingerprint zero and are linked like any other. Repeated rows
    get equal results; other columns are ignored.
    """
    prints = written(fingerprints(docs, shingle, id_col, text_col))
    nodes = written(prints.groupBy("fp").agg(F.min("doc_id").alias("node")))
    linked = components(near_links(nodes, radius))
    named = nodes.join(linked, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicate(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the one that names it.

    That is the one with the smallest id. A document without an id stays only
    if no document of its group has one. Rows that repeat an id stay together.
    """
    name = id_or_text_hash(docs)
    groups = near_duplicates(docs.select(name.alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, name == kept["_kept_id"], "left_semi")


def document_near_duplicates(spark, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, source_dir))
