"""Text statistics against a plain count, and rules on labelled rows."""

from __future__ import annotations

import re

from tests.llm.rows import TEXTS, docs
from tidemark.llm import quality


def by_hand(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = {w: 0 for w in windows}
    for w in windows:
        counts[w] += 1
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_statistics(spark):
    rows = {r.doc_id: r for r in quality.judged(docs(spark), []).collect()}
    for i, text in enumerate(TEXTS):
        expected = by_hand(text)
        assert tuple(rows[i][1:6]) == expected, text and text[:40]
        failed = expected[0] < 50 or 100 * expected[4] > 50 * expected[0]
        assert (rows[i].base_failed, rows[i].kept) == (failed, not failed)


def test_a_very_long_text_of_different_words_repeats_nothing(spark):
    words = 3_000_000
    text = " ".join(map(str, range(words)))
    table = spark.createDataFrame([(1, text), (2, text + " 5 6 7")], "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_repeat_words) for r in quality.judged(table, []).collect()}
    assert found == {1: (words, 0), 2: (words + 3, 6)}


def test_rules_reject_what_labels_call_bad(spark):
    def text(i: int) -> str:
        words = [f"w{i * 31 + k * k}" for k in range(80)]
        return " ".join(w + "%%" if i % 3 == 0 and k % 2 else w for k, w in enumerate(words))

    frame = docs(spark, [text(i) for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 600, 2)] + [(9999, 1), (None, 0), (1, None)], "doc_id long, quality int")
    rules = quality.learn_rules(frame, labels)
    assert rules
    assert {r.doc_id for r in quality.judged(frame, rules).where("kept").collect()} == {i for i in range(600) if i % 3}
    good = quality.good_documents(frame, labels)
    assert good.columns == frame.columns
    assert good.count() == 400
    assert quality.learn_rules(frame, labels.where("false")) == []
