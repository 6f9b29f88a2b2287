"""Mixing sources to target weights by Pareto order sampling.

A source's target divided by its size says how often its documents are wanted:
the whole part is taken as certain copies of each, and a sample gets one more.
Long documents are likelier to be in it than short ones. Documents are ranked by
the odds of a random number over the odds of their own inclusion, and the first
ones are taken until the source has its words. One further document, the one
that fits best, fills the gap that the last whole document leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import documents, id_or_text_hash, word_count, written

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3.0
# Ranks are cut into so many ranges per source; only the range at the cut is sorted by row.
RANGES = 1024
SEED = 17
# The odds of inclusion grow with a document's size to this power; 0 treats all alike.
LENGTH_POWER = 0.5
# Steps that halve the interval in which a source's odds lie.
HALVINGS = 50


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` from documents' ``source, size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size. A target stops at ``most`` times its source's size and the
    excess is shared among the others by weight, until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source: a window over them is small beside the documents.
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    sources = written(sources.withColumn("weight", weight))
    cap = F.col("source_size") * most
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level >= cap
        row = sources.agg(
            F.sum(F.when(full, 1).otherwise(0)), F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if row[0] == capped or not row[3]:
            break
        capped, level = row[0], ((row[1] or 0) - (row[2] or 0)) / row[3]
    return sources.select("source", "source_size", F.least(F.col("weight") * level, cap).alias("target"))


def _random(seed: int) -> Column:
    """A number strictly between 0 and 1 that depends on the document's id alone."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(2**52)


def _length_odds(size: Column, power: float) -> Column:
    """Odds of a document before its source's factor: equal for sizes with the same number of binary digits."""
    return F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(size, F.lit(1)))) * power)


def odds_factors(sizes: DataFrame, targets: DataFrame, power: float = LENGTH_POWER) -> DataFrame:
    """``targets`` with ``factor``: times a document's length odds, it gives the odds of one more copy.

    The factor makes the expected words of the sample equal to ``left``. It is
    found on the words per source and length class, of which there are few.
    """
    classes = sizes.where("size > 0").groupBy(F.col("source").alias("s"), _length_odds(F.col("size"), power).alias("odds")).agg(F.sum("size").alias("words"))
    classes = classes.groupBy("s").agg(F.sort_array(F.collect_list(F.struct("odds", "words"))).alias("classes"))
    joined = targets.join(classes, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")

    # Kept off both ends, where nearly all ranks would fall into one range.
    least = F.col("source_size") / RANGES
    wanted = F.greatest(least, F.least(F.col("left"), F.col("source_size") - least))

    def halved(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        odds = lambda c: F.exp(middle) * c["odds"]
        words = F.aggregate("classes", F.lit(0.0), lambda total, c: total + c["words"] * odds(c) / (1 + odds(c)))
        few = words < wanted
        return F.struct(F.when(few, middle).otherwise(bounds["low"]).alias("low"), F.when(few, bounds["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(-40.0).alias("low"), F.lit(40.0).alias("high"))
    factor = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halved, lambda bounds: F.exp(bounds["high"]))
    return joined.withColumn("factor", factor).drop("classes")


def mix(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MAX_COPIES, seed: int = SEED, power: float = LENGTH_POWER
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for rows ``doc_id, source, size``.

    ``copies`` is how often the mix repeats a document, at most ``most``. The
    same input and seed give the same mix. Null sources form a source of their
    own; documents of size 0 are never taken. Rows that repeat an id and size
    share their fate; those without an id are drawn together.
    """
    targets = source_targets(sizes, weights, most)
    whole = F.floor(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))
    targets = targets.withColumn("whole", whole.cast("int")).withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = written(odds_factors(sizes, targets, power))
    # The rank is odds over odds, r; u = r / (1 + r) orders alike and lies between 0 and 1, with the cut near one half.
    factors = targets.select(F.col("source").alias("s"), "factor")
    number = _random(seed)
    rank = number / (1 - number) / (F.col("factor") * _length_odds(F.col("size"), power))
    drawn = sizes.join(factors, F.col("source").eqNullSafe(F.col("s"))).select(*sizes.columns, (rank / (1 + rank)).alias("u"))
    drawn = drawn.withColumn("range", F.least(F.floor(F.col("u") * RANGES), F.lit(RANGES - 1)))
    ranges = drawn.groupBy("source", "range").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("range")
    ranges = ranges.withColumn("before", F.sum("words").over(upto) - F.col("words"))
    cut = ranges.join(targets.select(F.col("source").alias("s"), "left"), F.col("source").eqNullSafe(F.col("s"))).where(
        "before <= left and left < before + words"
    ).drop("s", "words")
    rows = drawn.where("size > 0").alias("d").join(
        cut.select(F.col("source").alias("s"), F.col("range").alias("r"), "before", "left"),
        F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")),
    )
    order = Window.partitionBy("source").orderBy("u", "doc_id")
    rows = rows.withColumn("sum", F.col("before") + F.sum("size").over(order))
    # The last document that fits, and the words that are missing after it.
    last = written(
        rows.groupBy("source").agg(
            F.max(F.when(F.col("sum") <= F.col("left"), F.struct("u", "doc_id"))).alias("last"),
            F.first("r").alias("r"),
            F.first("left").alias("left"),
            F.coalesce(F.max(F.when(F.col("sum") <= F.col("left"), F.col("sum"))), F.first("before")).alias("have"),
        ).select("source", F.coalesce("last", F.struct((F.col("r") / RANGES).alias("u"), F.lit(-(2**63)).alias("doc_id"))).alias("last"), (F.col("left") - F.col("have")).alias("gap"))
    )
    cuts = last.select(F.col("source").alias("s"), "last", "gap")
    at = F.struct("u", "doc_id")
    miss = F.abs(F.col("size") - F.col("gap"))
    filler = (
        drawn.join(cuts, F.col("source").eqNullSafe(F.col("s"))).where((at > F.col("last")) & (F.col("size") > 0) & (miss < F.col("gap")))
        .groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "doc_id")).alias("best")).select(F.col("source").alias("f"), F.col("best.doc_id").alias("filler"))
    )
    plan = written(
        targets.join(last.select(F.col("source").alias("s"), "last"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
        .join(filler, F.col("source").eqNullSafe(F.col("f")), "left")
        .select(F.col("source").alias("plan_source"), "source_size", "target", "whole", "last", "filler")
    )
    more = F.coalesce(at <= F.col("last"), F.lit(False)) | F.coalesce(F.col("doc_id") == F.col("filler"), F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("whole") + more.cast("int")).otherwise(0)
    return drawn.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    return written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, with their columns.

    Documents without an id take part like any other, told apart by their texts.
    """
    name = id_or_text_hash(docs)
    sizes = document_sizes(docs.select(name.alias("doc_id"), "source", "text"))
    taken = mix(sizes).where("copies > 0").groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max("copies").alias("_copies"))
    repeated = docs.join(taken, name == taken["_mixed_id"])
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns])


def document_mix(spark, source_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    return mix(document_sizes(documents(spark, source_dir))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
