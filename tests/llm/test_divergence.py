"""Source divergence against a plain count over all terms and pairs of sources."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tests.llm.rows import TEXTS, docs
from tidemark.llm import divergence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows: list[tuple], least: int) -> list[tuple]:
    counts, found_in = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [w.translate(LOWER) for w in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        found_in[lang or ""].update(set(words))
    out = []
    for lang, documents in found_in.items():
        terms = [t for t, n in documents.items() if n >= least]
        sources = {s: c for (group, s), c in counts.items() if group == lang}

        def shares(count: dict) -> dict:
            words = sum(count.get(t, 0) for t in terms)
            return {t: 1 + 10**9 * (count.get(t, 0) + 5) // (words + 5 * len(terms)) for t in terms}

        own, total = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in terms), o.encode()) for o in sources if o != s]
            above = [(total[t] - own[s][t], t.encode()) for t in terms if sources[s][t] and own[s][t] > total[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(above)[:50])):
                out += [(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("least", [1, 2, 1000])
def test_equals_plain_count(spark, monkeypatch, least):
    monkeypatch.setattr(divergence, "LEAST_DOCUMENTS", least)
    texts = TEXTS + [f"alpha{'x' * (i % 3)} Beta beta gamma-{'delta ' * (i % 5)} É é" for i in range(60)]
    table = docs(spark, texts)
    rows = [tuple(r) for r in table.select("text", "lang", "source").collect()]
    assert sorted(map(tuple, divergence.source_divergence(table).collect())) == plain(rows, least)


def test_counts_passed_on_early_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(divergence, "LEAST_DOCUMENTS", 2)
    table = docs(spark)
    whole = sorted(map(tuple, divergence.source_divergence(table).collect()))
    monkeypatch.setattr(divergence, "HELD_TERMS", 1)
    assert sorted(map(tuple, divergence.source_divergence(table).collect())) == whole


def test_no_documents(spark):
    assert divergence.source_divergence(docs(spark).limit(0)).count() == 0
