"""Mixes near their targets; packed pieces cover every token once."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models, normalizers

from tests.llm.rows import TEXTS, docs
from tidemark.llm import mixing, packing
from tidemark.llm.tokens import WordTokenizer, shared_tokenizer


def targets_by_hand(sizes: dict, weights=(5, 2, 1)) -> dict:
    order = sorted(s for s in sizes if s is not None) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        level = left / sum(weight[s] for s in sizes if s not in full)
        more = {s for s in sizes if s not in full and weight[s] * level > 3 * sizes[s]}
        if not more:
            return {s: 3 * sizes[s] if s in full else weight[s] * level for s in sizes}
        full |= more


def test_mix_comes_near_its_targets(spark):
    sources = ["a", "B", "é", None, "tiny", "z", "big"]
    rows = [(i, sources[i % 7] if i % 3 else "big", (i * 37) % 400 if i % 7 != 4 else 1) for i in range(3000)]
    mix = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    found = mix.collect()
    assert sorted((r.doc_id, r.source or "", r.size) for r in found) == sorted((i, s or "", n) for i, s, n in rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
        assert 0 <= r.copies <= 3
    expected = targets_by_hand(sizes)
    for r in found:
        assert r.target == pytest.approx(expected[r.source])
        assert r.source_size == sizes[r.source]
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 3 + 0.02 * target
    assert sorted(mix.collect()) == sorted(found)


def test_long_documents_are_taken_more_often(spark):
    # A third of source "b" is wanted, from as many short documents as long ones.
    rows = [(i, "b", 400 if i % 2 else 25) for i in range(8000)] + [(8000 + i, "a", 850) for i in range(1000)]
    rows = spark.createDataFrame(rows, "doc_id long, source string, size long")
    for power, least, most in [(0.5, 2.0, 4.0), (0.0, 0.85, 1.15)]:
        taken = {r["size"]: r.n for r in mixing.mix(rows, (2, 0.5), power=power).where("source = 'b' and copies > 0").groupBy("size").agg({"*": "count"}).toDF("size", "n").collect()}
        odds = {size: n / (4000 - n) for size, n in taken.items()}
        assert least <= odds[400] / odds[25] <= most * (1.25 if power else 1)


def test_mixed_documents_repeat_rows(spark):
    frame = docs(spark, TEXTS * 6)
    copies = {r.doc_id: r.copies for r in mixing.mix(mixing.document_sizes(frame)).collect()}
    mixed = mixing.mixed_documents(frame)
    assert mixed.columns == frame.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in copies.items() if n}
    assert mixing.mixed_documents(frame.where("false")).count() == 0


def test_documents_without_ids_are_mixed_as_well(spark):
    frame = spark.createDataFrame([(None if i % 2 else i, f"text {i} of one source", "a") for i in range(20)], "doc_id long, text string, source string")
    assert sorted(mixing.mixed_documents(frame).collect(), key=str) == sorted(frame.collect(), key=str)


def test_pack_balances_without_padding():
    lengths = [int(x) for x in np.random.default_rng(3).pareto(1.0, 900) * 200 + 1]
    pieces = packing.pack(lengths)
    held, tokens = defaultdict(list), defaultdict(list)
    for doc, start, length, sequence, offset in pieces:
        held[sequence].append((offset, length))
        tokens[doc].append((start, length))
    for parts, whole in [(held[s], None) for s in held] + [(tokens[d], n) for d, n in enumerate(lengths)]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        assert at == whole if whole else at <= 1024 and at & (at - 1) == 0
    assert sum(sum(n for _, n in p) < 1024 for p in held.values()) <= 10


def test_pieces_are_the_texts_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found = defaultdict(list)
    for r in packing.packed(docs(spark), path).collect():
        found[r.doc_id].append(r)
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        parts = sorted(found[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist() == ids
        assert {r.doc_tokens for r in parts} == {len(ids)}
    assert packing.packed(docs(spark).where("false"), path).count() == 0


def test_added_tokens_inside_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, words = Tokenizer.from_file(path), WordTokenizer(path)
    assert words.added
    for token in words.added:
        # Made-up texts around the token.
        for text in [token, f"hi end{token}", f"hi end{token}more text", f"one {token} two", f"a (b){token}\nc", f"hi {token[:-1]} {token[1:]}"]:
            assert np.frombuffer(words.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_runs_of_mixed_white_space_get_the_librarys_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, words = Tokenizer.from_file(path), WordTokenizer(path)
    pick = random.Random(7)
    parts = ["a", "word", "\u00a0", " ", " ", "\n", "\t", "\u2003", "3", "é", ".", "\x1c", "\u0085"]
    texts = ["a \u00a0 \u00a0 b", "x\n \ny"] + ["".join(pick.choice(parts) for _ in range(pick.randrange(30))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(words.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_new_words_need_no_splitting(tmp_path, monkeypatch):
    """Plain words and marks go straight to the merges, unless the vocabulary normalises its texts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "First plain words, Überréaliste (so);\nNext ones -- it's 7 ok."
    words, split = WordTokenizer(path), []
    monkeypatch.setattr(words, "whole", lambda part, whole=words.whole: split.append(part) or whole(part))
    tokenizer = Tokenizer.from_file(path)
    assert np.frombuffer(words.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert split == [" (so);\nNext", " --", " it's", " 7", "First"]
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.save(str(tmp_path / "lower.json"))
    lower = WordTokenizer(str(tmp_path / "lower.json"))
    assert np.frombuffer(lower.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_tasks_of_a_process_share_their_words(tmp_path):
    path = tmp_path / "vocabulary.json"
    path.write_text(Tokenizer(models.BPE()).to_str())
    first = shared_tokenizer(str(path))
    assert shared_tokenizer(str(path)) is first
    os.utime(path, ns=(0, 0))
    assert shared_tokenizer(str(path)) is not first
