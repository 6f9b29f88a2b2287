"""Licence statements against a comparison of every run of words with every template."""

from __future__ import annotations

import re
import textwrap

import pytest

from tests.llm.rows import TEXTS, docs
from tidemark.llm import licences

# Made-up texts around licence statements.
STATED = [
    "Some text.\nReleased under the MIT License.\nMore text.",
    "this WORK is licensed under the gnu general-public license; version 3",
    "This work is licensed under the GNU General Public License, version 2.\nLicensed under CC BY-NC 4.0.",
    "Licensed under the\nApache License,\nVersion 2.0.",
    "Released under the MIT License. And then the line goes on about other things.",
    "The licensed driver was released under a general permission.",
]


def by_hand(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    windows = []
    for name, wanted in licences.template_bigrams(licences.TEMPLATES):
        for first in [i for i, pair in enumerate(pairs) if pair in wanted]:
            seen, best = set(), (0, 0)
            for last in range(first, min(len(pairs), first + 3 * len(wanted) // 2)):
                if pairs[last] in wanted:
                    seen.add(pairs[last])
                    best = max(best, (2 * len(seen) / (last - first + 1 + len(wanted)), last))
            if best[0] >= 0.8:
                windows.append((best[0], best[1] - first, name, first, best[1]))
    kept = []
    for window in sorted(windows, reverse=True):
        if all(window[3] > k[4] + 1 or k[3] > window[4] + 1 for k in kept):
            kept.append(window)
    return {(first, name, round(dice, 9)) for dice, _, name, first, _ in kept}


def test_statements(spark):
    texts = STATED + TEXTS + [t.replace("\n\n", "\n") for t in licences.TEMPLATES.values()]
    found = {(r.doc_id, r.passage, r.licence, round(r.dice, 9)) for r in licences.licence_statements(docs(spark, texts)).collect()}
    assert found == {(i, *x) for i, text in enumerate(texts) for x in by_hand(text)}
    assert {(0, 2, "MIT", 1.0), (1, 0, "GPL-3.0", 1.0), (3, 0, "Apache-2.0", 1.0), (4, 0, "MIT", 1.0)} <= found
    assert 5 not in {r[0] for r in found}
    assert licences.licence_statements(docs(spark).where("false")).count() == 0


def test_statements_inside_longer_texts(spark):
    around = "Some words before it that say nothing.\n{}\nAnd other words after it."
    wholes = {name: text.split("\n\n")[-1] for name, text in licences.TEMPLATES.items() if name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")}
    texts = [around.format(textwrap.fill(text, 80)) for text in wholes.values()]
    texts += ["Here is the tool. It is released under the MIT License. Have fun with it.", "Released under the MIT License. " * 3]
    found = [(r.doc_id, r.licence) for r in licences.licence_statements(docs(spark, texts)).collect()]
    assert set(found) == {*enumerate(wholes), (4, "MIT"), (5, "MIT")}
    assert found.count((5, "MIT")) == 3


@pytest.mark.parametrize("least", [0.5, 0.8, 0.95])
def test_every_match_has_a_telltale_word(least):
    known = licences.template_bigrams(licences.TEMPLATES)
    words = set(licences.telltale_words(known, least))
    for _, bigrams in known:
        without = {b for b in bigrams if not words & set(b.split())}
        size = max(len(without), licences.fewest_bigrams(len(bigrams), least))
        assert 2 * len(without) / (size + len(bigrams)) < least
