"""Byte-level BPE ids of whole texts, and the bytes that ids stand for.

A vocabulary of ranks merges bytes within pre-tokens, the matches of a split
pattern. A long text is cut into chunks that overlap, which separate tasks
split into pre-tokens. A chunk may begin inside a pre-token, but soon its
boundaries and those of the chunk before it agree, and from there on both go on
alike. The text is cut again at these places, and the pieces are encoded in
separate tasks. Texts where some overlap has no common boundary, such as one
word of many thousand letters, are encoded in one piece.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import documents, text_or_empty, written

# How the vocabularies of public rank files split text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 15
OVERLAP = 1 << 11
# The end of a chunk can hide how a match goes on or what follows it.
UNSURE_END = 4
# The library's stack overflows in runs of about a million white-space characters.
LONG_SPACE = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit numbers."""

    def __init__(self, ranks_path: str, pattern: str = PATTERN):
        import regex
        import tiktoken

        ranks = read_ranks(ranks_path)
        self.by_match = tiktoken.Encoding("matches", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.as_one = tiktoken.Encoding("one match", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.long_space = regex.compile(rf"\s{{{LONG_SPACE},}}")

    def ids(self, text: str) -> bytes:
        found, done = [], 0
        for run in self.long_space.finditer(text) if len(text) >= LONG_SPACE else ():
            # The run is one match, but for a last character that goes with the word after it.
            end = run.end() - (run.end() < len(text))
            found += self.by_match.encode_ordinary(text[done : run.start()]) + self.as_one.encode_ordinary(text[run.start() : end])
            done = end
        return array("I", found + self.by_match.encode_ordinary(text[done:])).tobytes()


def mapped(df: DataFrame, source: str, target: str, function: Callable[[], Callable]) -> DataFrame:
    """``df`` with column ``source`` replaced by binary ``target``; ``function()`` makes the task's converter."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        converter = function()
        for batch in batches:
            values = pa.array([converter(value) for value in batch[source].to_pylist()], pa.binary())
            rest = [name for name in batch.schema.names if name != source]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in rest), values], names=[*rest, target])

    rest = df.drop(source)
    return df.select(*rest.columns, source).mapInArrow(convert, rest.schema.add(target, "binary"))


def split_chunks(texts: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """Overlapping chunks of ``row, doc_id, text`` with the pre-token boundaries of their first and last stretch.

    ``head`` and ``tail`` count from the start of the chunk and of the next one.
    Only boundaries in front of white space are kept: they hold whatever version
    of Unicode a library knows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc, text in zip(*(batch[name].to_pylist() for name in ("row", "doc_id", "text"))):
                last = max(len(text) // chunk - 1, 0)
                for k in range(last + 1):
                    part = text[k * chunk :] if k == last else text[k * chunk : (k + 1) * chunk + overlap]
                    yield pa.RecordBatch.from_pydict({"row": [row], "doc_id": pa.array([doc], batch["doc_id"].type), "chunk": [k], "last": [k == last], "text": [part]})

    def boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        splitter, space_begins = regex.compile(pattern), regex.compile(r"(?<!\s)\s")
        for batch in batches:
            head, tail = [], []
            for text in batch["text"].to_pylist():
                starts = {m.start() for m in splitter.finditer(text)} & {m.start() for m in space_begins.finditer(text)}
                head.append([p for p in starts if p < overlap])
                tail.append([p - chunk for p in starts if chunk <= p <= len(text) - UNSURE_END])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(head, kind), pa.array(tail, kind)], names=[*batch.schema.names, "head", "tail"])

    columns = f"row long, doc_id {texts.schema['doc_id'].dataType.simpleString()}, chunk long, last boolean, text string"
    chunks = texts.mapInArrow(cut, columns).repartition("row", "chunk")
    return chunks.mapInArrow(boundaries, f"{columns}, head array<int>, tail array<int>")


def pieces(chunks: DataFrame, chunk: int) -> DataFrame:
    """``row, doc_id, chunk, text``: the texts cut anew where the boundaries of neighbouring chunks agree."""
    order, row = Window.partitionBy("row").orderBy("chunk"), Window.partitionBy("row")
    cuts = (
        chunks.select("row", "chunk", F.array_min(F.array_intersect("head", F.lag("tail").over(order))).alias("start"))
        .select("row", "chunk", "start", F.lead("start").over(order).alias("end"), (F.count_if(F.col("start").isNull()).over(row) > 1).alias("whole"))
    )
    start = F.when(F.col("whole"), 0).otherwise(F.coalesce("start", F.lit(0)))
    end = F.when(F.col("last"), F.length("text")).when(F.col("whole"), chunk).otherwise(chunk + F.col("end"))
    parts = chunks.join(cuts, ["row", "chunk"]).select("row", "doc_id", "chunk", "whole", F.substring("text", start + 1, end - start).alias("text"))
    joined = parts.where("whole").groupBy("row", "doc_id").agg(F.min("chunk").alias("chunk"), F.expr("listagg(text) within group (order by chunk)").alias("text"))
    return parts.where("not whole").drop("whole").unionByName(joined)


def encoded(
    docs: DataFrame, ranks_path: str, pattern: str = PATTERN, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """``doc_id, ids`` for every row: the token ids of its whole text, without special tokens.

    ``ids`` are little-endian unsigned 32-bit numbers. Null and empty texts have
    none. Rows with equal or null ids are encoded each; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    long = F.length("text") > 2 * chunk

    def encoder() -> Callable[[str], bytes]:
        return Encoder(ranks_path, pattern).ids

    chunks = written(split_chunks(texts.where(long).withColumn("row", F.monotonically_increasing_id()), pattern, chunk, overlap))
    parts = mapped(pieces(chunks, chunk), "text", "ids", encoder)
    stitched = parts.groupBy("row", "doc_id").agg(F.expr("listagg(ids) within group (order by chunk)").alias("ids"))
    return mapped(texts.where(~long), "text", "ids", encoder).unionByName(stitched.drop("row"))


def decoded(tokens: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """``tokens`` with the bytes of its ids as binary column ``bytes`` in place of the ids; null ids have none."""

    def decoder() -> Callable[[bytes | None], bytes]:
        by_id = {rank: token for token, rank in read_ranks(ranks_path).items()}
        return lambda ids: b"".join([by_id[i] for i in array("I", ids or b"")])

    return mapped(tokens, ids_col, "bytes", decoder)


def document_tokens(spark, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = encoded(documents(spark, source_dir), path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids"
    )
    return decoded(tokens, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))
