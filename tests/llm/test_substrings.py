"""Repeated substrings against a look at every string of every text (texts made up)."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.rows import docs
from tidemark.llm import substring_dedup
from tidemark.llm.substring_dedup import LENGTH, without_repeats


def by_hand(texts: list[str | None]) -> list[tuple]:
    texts = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    rows = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - LENGTH + 1):
            if counts[t[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        rows.append((len(t), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(c for c, g in zip(t, gone, strict=True) if not g)))
    return rows


@pytest.mark.parametrize("limit", [substring_dedup.GROUP_LIMIT, 2])
def test_repeated_bytes_go(spark, monkeypatch, limit):
    monkeypatch.setattr(substring_dedup, "GROUP_LIMIT", limit)
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeioäxtrs") for _ in range(rng.randint(1, 8)))
    passage = lambda n: " ".join(word() for _ in range(n))
    shared = [passage(n) for n in (30, 45, 60, 200)] + ["x" * 199, "y" * 200, "ab" * 150, "z" * 900]
    texts: list[str | None] = [None, "", shared[5], shared[5], shared[4], shared[4], shared[6], shared[7]]
    for _ in range(60):
        parts = [passage(rng.randint(0, 60)) if rng.random() < 0.5 else rng.choice(shared) for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice(["", " ", "\n"]).join(parts))
    copy = passage(400)
    for _ in range(6):
        at = rng.randrange(len(copy))
        texts.append(copy[:at] + word() + copy[at + 3 :])
    texts += [shared[3][:210], shared[3][5:206], shared[3][7:206]]
    found = sorted(without_repeats(docs(spark, texts)).collect())
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == by_hand(texts)
    assert without_repeats(docs(spark).where("false")).count() == 0
