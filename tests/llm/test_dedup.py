"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import xxhash

from tests.llm.rows import TEXTS, docs
from tidemark.llm import exact_dedup, simhash_dedup
from tidemark.llm.cuckoo import CuckooFilter


def digest(x) -> bytes:
    return hashlib.sha256(str(x).encode()).digest()


def test_cuckoo_filter_inserts_deletes_and_overflows():
    keys = [digest(i) for i in range(3000)]
    table = CuckooFilter.of(keys)
    assert all(k in table for k in keys)
    for k in keys[:1500]:
        table.delete(k)
    assert all(k in table for k in keys[1500:])
    assert sum(k in table for k in keys[:1500]) < 15
    small = CuckooFilter(1)
    assert not all(small.insert(k) for k in keys[:9])


def test_index_keeps_batches_and_deletes(spark):
    def batch(rows):
        return spark.createDataFrame([(digest(k), i, n) for k, i, n in rows], "digest binary, keep_id long, group_size long")

    index = exact_dedup.update_index(None, batch([(k, k, 1) for k in range(200)]), 4).cache()
    index = exact_dedup.update_index(index, batch([(k, 1000 + k, 2) for k in range(190, 300)] + [(5, 0, 0), (999, 0, 0)]), 4)
    live = {bytes(r.digest): (r.keep_id, r.group_size) for r in index.where("digest is not null").collect()}
    assert live == {digest(k): (1000 + k, 3 if k < 200 else 2) if k >= 190 else (k, 1) for k in range(300) if k != 5}


def test_exact_duplicates(spark):
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs(spark)).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        group = [j for j, other in enumerate(TEXTS) if (other or "") == (text or "")]
        row = found[i]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), i == max(group))
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert exact_dedup.exact_duplicates(docs(spark).where("false")).count() == 0
    kept = exact_dedup.deduplicate(docs(spark))
    assert kept.columns == docs(spark).columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def test_rows_without_id_keep_their_texts(spark):
    rows = [(1, "a"), (2, "a"), (None, "a"), (None, "b"), (None, "b"), (None, "c"), (None, None), (3, "d")]
    kept = exact_dedup.deduplicate(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame([(2, "a"), (None, "b"), (None, "c"), (None, None), (3, "d")], kept.schema).collect()))


def slow_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(fps: list[int], radius: int) -> list[int]:
    group = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= radius:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return group


def test_near_duplicates(spark):
    found = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs(spark)).collect()}
    fps = [slow_fingerprint(t) for t in TEXTS]
    assert [found[i].fingerprint for i in range(len(TEXTS))] == [f"{f:016x}" for f in fps]
    assert [found[i].component_id for i in range(len(TEXTS))] == components_by_hand(fps, 3)
    assert simhash_dedup.near_duplicates(docs(spark).where("false")).count() == 0


def chained(n: int) -> list[int]:
    """Fingerprints in chains of small steps, and unrelated ones."""
    rng = random.Random(5)
    fps = [0, (1 << 64) - 1]
    while len(fps) < n:
        start = rng.getrandbits(64) if rng.random() < 0.3 else rng.choice(fps)
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            start ^= 1 << bit
        fps.append(start)
    return list(dict.fromkeys(fps))


def test_covering_tables_find_every_link(spark, monkeypatch):
    fps = chained(300)
    signed = np.array(fps, np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame([(f, i) for i, f in enumerate(signed)], "fp long, node long")
    expected = components_by_hand(fps, 3)
    for limit in (simhash_dedup.GROUP_LIMIT, 4):  # the small limit splits groups by finer masks
        monkeypatch.setattr(simhash_dedup, "GROUP_LIMIT", limit)
        linked = {r.node: r.component for r in simhash_dedup.components(simhash_dedup.near_links(nodes, 3)).collect()}
        assert [linked.get(i, i) for i in range(len(fps))] == expected
