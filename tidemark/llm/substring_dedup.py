"""Removal of every byte that a long repeated substring covers.

A string of ``LENGTH`` bytes is looked up through one anchor: the position in it
whose next ``SEED`` bytes have the smallest hash. Equal strings have equal
anchors at equal offsets, so only strings whose anchors' seeds occur twice can
repeat. Neighbouring strings mostly share an anchor; the stretch that they cover
together is compared first, and only where stretches around one seed differ, at
the edges of a repeated passage, are the strings compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import documents, text_or_empty, written

LENGTH = 200
SEED = 64
# Texts are hashed in blocks whose positions fit in so many bits.
PLACE_BITS = 20
# Up to so many different stretches, of at most 336 bytes, are compared at once.
GROUP_LIMIT = 10_000
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(11).integers(1, 2**64 - 1, 256, np.uint64)


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` neighbouring codes, by doubling."""
    whole, done = None, 0
    part, size, factor = codes, 1, BASE
    while True:
        if length & size:
            if whole is None:
                whole = part
            else:
                n = len(part) - done
                whole = whole[:n] * np.uint64(factor) + part[done : done + n]
            done += size
        if done == length:
            break
        part = part[:-size] * np.uint64(factor) + part[size:]
        size, factor = 2 * size, factor * factor % 2**64
    mixed = (whole ^ (whole >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1 : width - 1 + n])


def anchors(text: bytes) -> tuple[np.ndarray, ...]:
    """``seed, stretch, start, strings`` of each anchor: two hashes, and the strings it stands for."""
    found = []
    step = (1 << PLACE_BITS) - LENGTH
    for base in range(0, max(len(text) - LENGTH + 1, 0), step):
        codes = BYTE_CODES[np.frombuffer(text, np.uint8, min(len(text) - base, step + LENGTH - 1), base)]
        seeds, strings = window_hashes(codes, SEED), window_hashes(codes, LENGTH)
        low = np.uint64((1 << PLACE_BITS) - 1)
        at = sliding_min((seeds & ~low) | np.arange(len(seeds), dtype=np.uint64), LENGTH - SEED + 1) & low
        start = np.flatnonzero(np.diff(at, prepend=np.uint64(2**63)))
        last = np.append(start[1:], len(at)) - 1
        stretch = (strings[start] * np.uint64(3) + strings[last]) * np.uint64(BASE) + (last - start).astype(np.uint64)
        found.append((seeds[at[start]].view(np.int64), stretch.view(np.int64), start + base, last - start + 1))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else tuple(np.zeros((4, 0), np.int64))


ANCHORS = "doc_id long, seed long, stretch long, start long, strings int"


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [(doc, anchors(bytes(text))) for doc, text in zip(batch["doc_id"], batch["bytes"], strict=True)]
        columns = [np.concatenate(c) for c in zip(*(a for _, a in found), strict=True)] if found else [[]] * 4
        yield pd.DataFrame(dict(zip(["seed", "stretch", "start", "strings"], columns, strict=True))).assign(
            doc_id=np.repeat([d for d, _ in found], [len(a[0]) for _, a in found])
        )[["doc_id", "seed", "stretch", "start", "strings"]]


def _stretch_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes that the strings of the given stretches of a document cover."""
    for batch in batches:
        rows = [
            (s["seed"], doc, s["start"], s["single"], bytes(text[s["start"] : s["start"] + s["strings"] + LENGTH - 1]))
            for doc, text, stretches in zip(batch["doc_id"], batch["bytes"], batch["stretches"], strict=True) for s in stretches
        ]
        yield pd.DataFrame(rows, columns=["seed", "doc_id", "start", "single", "bytes"])


def _hashed(stretches: list[dict]) -> tuple[np.ndarray, ...]:
    """Document, start and hash of every string; whether its stretch is the only one and its group dealt to several tasks."""
    codes = BYTE_CODES[np.frombuffer(b"".join(s["bytes"] for s in stretches), np.uint8)]
    sizes = np.array([len(s["bytes"]) for s in stretches])
    strings = sizes - LENGTH + 1
    offset = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    hashes = window_hashes(codes, LENGTH)[np.repeat(np.cumsum(sizes) - sizes, strings) + offset]
    docs, start, single, dealt = (np.repeat([s[name] for s in stretches], strings) for name in ("doc_id", "start", "single", "dealt"))
    return docs, start + offset, hashes.view(np.int64), single, dealt


def _repeats(stretches: list[dict]) -> Iterator[pd.DataFrame]:
    """Runs of strings that repeat within the stretches; of groups dealt to several tasks also each different string.

    A string that may still repeat in another task comes with its place.
    """
    docs, start, hashes, single, dealt = _hashed(stretches)
    _, at, n = np.unique(hashes, return_inverse=True, return_counts=True)
    kept = np.flatnonzero((n[at] > 1) & single)
    first = np.flatnonzero((np.diff(docs[kept], prepend=-1) != 0) | (np.diff(start[kept], prepend=-9) != 1))
    yield pd.DataFrame({"doc_id": docs[kept][first], "start": start[kept][first], "strings": np.diff(first, append=len(kept)), "string": None})
    if dealt.any():
        one = np.flatnonzero(dealt)[np.unique(hashes[dealt], return_index=True)[1]]
        alone = (n[at[one]] == 1) & single[one]
        yield pd.DataFrame({"doc_id": docs[one], "start": start[one], "strings": alone.astype(int), "string": hashes[one]})


def _repeats_in_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Equal strings lie in one group, so as many groups are compared together as the limit allows."""
    held: list[dict] = []
    for batch in batches:
        for group in batch["stretches"]:
            if held and len(held) + len(group) > GROUP_LIMIT:
                yield from _repeats(held)
                held = []
            held.extend(group)
    if held:
        yield from _repeats(held)


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """``doc_id, start, strings``: runs of string starts whose strings occur elsewhere too."""
    found = written(texts.mapInPandas(_anchor_rows, ANCHORS))
    repeated = found.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed")
    found = written(found.join(repeated, "seed", "left_semi"))
    place = F.struct("doc_id", "start", "strings")
    stretches = written(found.groupBy("seed", "stretch").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one")))
    whole = found.join(stretches.where("n > 1").select("seed", "stretch"), ["seed", "stretch"], "left_semi").select("doc_id", "start", "strings")
    # Around seeds with several stretches, one document of each stretch shows its bytes. Only
    # stretches that occur once still need an answer.
    several = written(stretches.groupBy("seed").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"))
    shown = stretches.join(several, "seed", "left_semi").groupBy("one.doc_id").agg(F.collect_list(F.struct("seed", "one.start", "one.strings", (F.col("n") == 1).alias("single"))).alias("stretches"))
    shown = written(texts.join(shown, "doc_id").mapInPandas(_stretch_rows, "seed long, doc_id long, start long, single boolean, bytes binary"))
    # The stretches around a frequent seed are dealt to several tasks. Most repeats show in each of
    # them; strings that a task has once are then looked up among the different strings of the others.
    tasks = several.select("seed", F.ceil(F.col("kinds") / GROUP_LIMIT).alias("tasks"))
    stretch = F.struct("doc_id", "start", "single", "bytes", (F.col("tasks") > 1).alias("dealt"))
    groups = shown.join(tasks, "seed").groupBy("seed", F.pmod(F.xxhash64("doc_id", "start"), "tasks")).agg(F.collect_list(stretch).alias("stretches"))
    found = written(groups.select("stretches").mapInPandas(_repeats_in_groups, "doc_id long, start long, strings long, string long"))
    strings = found.where("string is not null")
    twice = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    late = strings.where("strings = 1").join(twice, "string", "left_semi")
    return whole.unionByName(found.where("string is null").drop("string")).unionByName(late.drop("string"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: what is left of every text, as UTF-8 bytes.

    Every byte goes that a string of 200 bytes covers which also starts
    anywhere else, in the same document or another; overlapping occurrences
    count. Null texts are empty. Rows that repeat an id and text repeat each
    other and lose all strings of that length. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).cast("binary").alias("bytes"))
    runs = repeated_stretches(texts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, found in zip(*batch, strict=True):
                text = bytes(text)
                if found is None or not len(found):
                    rows.append((0, 0, text))
                    continue
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, [r["start"] for r in found], 1)
                np.add.at(depth, [r["start"] + r["strings"] + LENGTH - 1 for r in found], -1)
                gone = np.cumsum(depth)[:-1] > 0
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                rows.append((int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    joined = texts.join(runs, "doc_id", "left").select("doc_id", F.length("bytes").cast("long").alias("n_bytes"), cut("bytes", "runs").alias("cut"))
    return joined.select("doc_id", "n_bytes", "cut.*")


def document_substrings(spark, source_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    found = without_repeats(documents(spark, source_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
