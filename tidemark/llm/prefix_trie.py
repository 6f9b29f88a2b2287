"""The trie of conversation beginnings, with what sharing them would save.

A node is a distinct sequence of first turns. Equal conversations collapse into
one weighted sequence first, so a popular conversation costs as much as a rare
one. A sequence that no other one continues is a leaf. Every sequence then adds
its weight to the nodes along it.

What a subtree saves needs each of its nodes once, though many sequences pass
it. A node therefore belongs to the sequence with the smallest conversation id
below it: a sequence owns all its nodes from some depth on, or none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import text_or_empty, written

PATHS = "conv_id long, key binary, path array<struct<node: binary, rest: bigint>>"
BLOCKS = "key binary, first long, ids string"
ENDS = "key binary, ends_sha256 string"


def ordered_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, messages``: the turns ``role, text`` of every conversation in order.

    Turns without a number come first; equal numbers are ordered by role and
    text. Null roles and texts become empty. Turns without a conversation id
    belong to none and are left out.
    """
    turn = F.struct("turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text"))
    return (
        turns.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("messages"))
    )


def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each conversation from the root on, with the characters from a node's last text to the end."""
    for batch in batches:
        found = []
        for messages in batch["messages"].to_pylist():
            state = hashlib.blake2b(digest_size=16)
            nodes, sizes = [state.digest()], [0]
            for message in messages or ():
                for part in (message["role"] or "", message["text"] or ""):
                    data = part.encode()
                    state.update(len(data).to_bytes(8, "little") + data)
                nodes.append(state.digest())
                sizes.append(len(message["text"] or ""))
            rest = list(accumulate(reversed(sizes)))[::-1]
            found.append([{"node": node, "rest": size} for node, size in zip(nodes, rest)])
        kind = pa.list_(pa.struct([("node", pa.binary()), ("rest", pa.int64())]))
        keys = pa.array([path[-1]["node"] for path in found], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["conv_id"], keys, pa.array(found, kind)], names=["conv_id", "key", "path"])


def id_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring ids of one sequence joined to one text, batch by batch."""
    for batch in batches:
        keys, ids = batch["key"].to_pylist(), batch["conv_id"].to_pylist()
        starts = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
        yield pa.RecordBatch.from_arrays([pa.array([keys[i] for i in starts], pa.binary()), pa.array([ids[i] for i in starts], pa.int64()), pa.array(texts, pa.string())], names=["key", "first", "ids"])


def block_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined blocks of each sequence, which arrive in order."""

    def digests(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.binary()), pa.array([d for _, d in found], pa.string())], names=["key", "ends_sha256"])

    current, state = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
            if key == current:
                state.update(b"," + ids.encode())
                continue
            if state:
                done.append((current, state.hexdigest()))
            current, state = key, hashlib.sha256(ids.encode())
        yield digests(done)
    if state:
        yield digests([(current, state.hexdigest())])


def end_lists(conversations: DataFrame) -> DataFrame:
    """``key, ends_sha256``: the digest of the ids, in order and joined by commas, of every distinct sequence.

    The ids of a popular sequence are sorted and joined in many tasks; only the
    joined blocks meet in one, which reads them as a stream.
    """
    ids = conversations.select("key", "conv_id")
    blocks = ids.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(id_blocks, BLOCKS)
    return blocks.repartition("key").sortWithinPartitions("key", "first").mapInArrow(block_digests, ENDS)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conv_id, messages``, an array of ``role, text``.

    ``conv_id`` is the smallest id of the node's members, the conversations that
    begin with it, and names the node together with ``depth``. Leaves, and the
    characters saved when every member beyond the first reuses a node's last text,
    are counted over the node's subtree. ``ends_sha256`` digests the ids of the
    members that end at the node. Conversations without messages end at the
    root; ids must be unique and not null. Without conversations there is no node.
    """
    conversations = written(conversations.select("conv_id", "messages").mapInArrow(paths, PATHS))
    sequences = written(
        conversations.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("conv_id").alias("conv_id"), F.first("path").alias("path"))
        .join(end_lists(conversations), "key")
    )
    last = F.size("path") - 1
    nodes = written(
        sequences.select("conv_id", last.alias("last"), F.posexplode("path").alias("depth", "at"))
        .groupBy(F.col("at.node").alias("key")).agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.max(F.col("depth") < F.col("last")).alias("continued"))
    )
    leaves = sequences.join(nodes.where("continued"), "key", "left_anti").select("key", F.lit(1).alias("leaf"))
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"))
    weighted = sequences.join(leaves, "key", "left").join(owned, "conv_id", "left").select(
        "conv_id", "copies", "path", "top", "ends_sha256", F.coalesce("leaf", F.lit(0)).alias("leaf"), last.alias("last")
    )
    once = F.when(F.col("top").isNull(), 0).otherwise(F.col("path")[F.greatest("depth", "top")].rest)
    totals = written(
        weighted.select("*", F.posexplode("path").alias("depth", "at"))
        .select(
            "conv_id", "copies", "leaf", "depth", F.col("at.node").alias("key"),
            F.when(F.col("depth") > 0, F.col("path")[F.greatest(F.col("depth") - 1, F.lit(0))].node).alias("parent"),
            (F.col("copies") * F.col("at.rest") - once).alias("saved"),
            F.when(F.col("depth") == F.col("last"), F.col("ends_sha256")).alias("ends"),
        )
        .groupBy("key").agg(
            F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.sum("copies").alias("n_convs"),
            F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"), F.max("ends").alias("ends"),
        )
    )
    children = totals.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return totals.join(children, "key", "left").join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
