"""Cost-balanced packing of tokenised documents into fixed-length sequences.

A piece of n tokens costs n for the linear layers and n * n / capacity for
attention. Stretches that fill a sequence get one of their own. What is left of
the documents is assigned in descending length to the sequence of lowest cost
that has room; the few that fit nowhere are cut to fill the rooms that remain.
The sequences of a block hold exactly its tokens: all have the full capacity
but the last ones, whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import documents, text_or_empty
from tidemark.llm.tokens import shared_tokenizer

CAPACITY = 1024
# Documents packed together; a block's sequences are independent of other blocks.
BLOCK_DOCUMENTS = 2048
END_ID = 0
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``document, start, length, sequence, offset`` that cover every token once."""
    pieces, rests, sequence = [], [], 0
    for doc, tokens in enumerate(lengths):
        full = tokens // capacity
        pieces += [(doc, k * capacity, capacity, sequence + k, 0) for k in range(full)]
        sequence += full
        if tokens % capacity:
            rests.append((tokens % capacity, doc, full * capacity))
    total = sum(r[0] for r in rests)
    sizes = [capacity] * (total // capacity) + [1 << b for b in range(capacity.bit_length() - 1, -1, -1) if total % capacity >> b & 1]
    size = np.array(sizes, np.int64)
    room, cost = size.copy(), np.zeros(len(size))

    def put(doc: int, start: int, length: int, at: int) -> None:
        pieces.append((doc, start, length, sequence + at, int(size[at] - room[at])))
        room[at] -= length
        cost[at] += length + length * length / capacity

    unplaced = []
    for length, doc, start in sorted(rests, key=lambda r: (-r[0], r[1])):
        at = int(np.where(room >= length, cost, np.inf).argmin())
        if room[at] >= length:
            put(doc, start, length, at)
        else:
            unplaced.append((length, doc, start))
    for length, doc, start in unplaced:
        while length:
            at = int(room.argmax())
            part = min(length, int(room[at]))
            put(doc, start, part, at)
            start, length = start + part, length - part
    return pieces


def packed(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: where it lies in its document and sequence, and its ids.

    ``ids`` are little-endian unsigned 32-bit numbers. Every document ends with
    id 0, so null and empty texts have one token. Repeated rows are packed
    each; other columns are ignored. Blocks are packed where their documents
    are read, without a shuffle; ``sequence_id`` is unique over the table.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = shared_tokenizer(tokenizer_path)
        end = END_ID.to_bytes(4, "little")
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first in range(0, len(batch), BLOCK_DOCUMENTS):
                block = batch.iloc[first : first + BLOCK_DOCUMENTS]
                ids = [tokenizer.ids(text) + end for text in block["text"]]
                names = block["doc_id"].tolist()
                pieces = pack([len(x) // 4 for x in ids], capacity)
                yield pd.DataFrame(
                    [(names[d], s, n, len(ids[d]) // 4, base + q, o, ids[d][4 * s : 4 * (s + n)]) for d, s, n, q, o in pieces],
                    columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )
                base += 1 + max(p[3] for p in pieces)

    return docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")).mapInPandas(blocks, PIECES)


def document_packing(spark, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in training sequences, with a checksum of their ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packed(documents(spark, source_dir), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
