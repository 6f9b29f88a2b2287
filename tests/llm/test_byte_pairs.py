"""Chunked byte-pair encoding against encoding each text at once."""

from __future__ import annotations

import hashlib
import os
import random
from array import array

import pytest
import tiktoken

from tests.llm.rows import TEXTS, docs
from tidemark.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks_path), special_tokens={})


def joined(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def mixed_texts() -> list[str]:
    """Random texts made up of parts that the split pattern treats in different ways."""
    pick = random.Random(5)
    parts = ["a", "word ", "  ", "\n", "'s", "'re", "é", "漢", "1", "23 ", "!", "   ", "don't ", "՘", "xyz" * 20, "🙂", "\t\t "]
    return ["".join(pick.choice(parts) for _ in range(n)) for n in (5, 30, 200, 1000, 3000, 9000)]


@pytest.mark.parametrize("chunk,overlap", [(64, 24), (500, 60), (1 << 15, 1 << 11)])
def test_ids_equal_the_library_and_decode(spark, ranks_path, library, chunk, overlap):
    texts = TEXTS + mixed_texts() + ["a" * 700, " " * 900 + "b", "x " * 400]
    found = byte_pairs.encoded(docs(spark, texts), ranks_path, chunk=chunk, overlap=overlap)
    rows = {r.doc_id: bytes(r.bytes) for r in byte_pairs.decoded(found, ranks_path).collect()}
    assert {r.doc_id: bytes(r.ids) for r in found.collect()} == {i: joined(library.encode_ordinary(t or "")) for i, t in enumerate(texts)}
    assert rows == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_repeated_and_missing_ids(spark, ranks_path, library):
    text = "one two three " * 30
    table = spark.createDataFrame([(1, text), (1, text), (None, text), (None, "x")], "doc_id long, text string")
    found = byte_pairs.encoded(table, ranks_path, chunk=50, overlap=20).collect()
    whole = joined(library.encode_ordinary(text))
    assert sorted((r.doc_id or 0, bytes(r.ids)) for r in found) == sorted([(1, whole), (1, whole), (0, whole), (0, joined(library.encode_ordinary("x")))])


def test_long_white_space_is_one_match(ranks_path, library):
    encoder = byte_pairs.Encoder(ranks_path)
    for text in ("a" + " " * 200_000 + "b c", "\n" * 150_000, " \t" * 60_000 + " x"):
        assert encoder.ids(text) == joined(library.encode_ordinary(text))
    millions = "a" + " " * 3_000_000 + "b"
    tokens = [library.decode_single_token_bytes(i) for i in array("I", encoder.ids(millions))]
    assert b"".join(tokens) == millions.encode() and tokens[-1] == b" b"


def test_document_digests(spark, ranks_path, library, tmp_path):
    docs(spark).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in byte_pairs.document_tokens(spark, str(tmp_path)).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        assert found[i] == (len(ids), hashlib.sha256(joined(ids)).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_no_documents(spark, ranks_path):
    assert byte_pairs.encoded(docs(spark).limit(0), ranks_path).count() == 0
