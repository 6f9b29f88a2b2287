"""How far the sources of each language differ in the words they use.

Every source of a language gives each common term a smoothed share of its
words. Two sources are as far apart as the sum of the differences of these
shares. Most terms are missing from most sources, so the sum starts as if all
were missing from both and is then corrected where they aren't. The corrections
come from a frequent-pattern tree: a term is a path of the sources that have it,
in order, each with its share there; terms with equal beginnings share nodes, and
a node is compared once with each of its ancestors, for all terms below it.
All arithmetic is on whole numbers, so results don't depend on the order of rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import documents, text_or_empty, written

LEAST_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
# Terms that a task holds before it passes its counts on.
HELD_TERMS = 200_000
# Pairs of counts that a task holds likewise.
HELD_PAIRS = 500_000
# Letters of ASCII in lower case and all bytes of other characters stay; the rest separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
COUNTS = "lang string, source string, term string, n long, docs long"
ALONE = (None, None)
PAIRS = "lang string, source string, n long, other string, other_n long, terms long"


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source, summed as far as memory allows."""

    def summed() -> Iterator[pa.RecordBatch]:
        for (lang, source), words in total.items():
            terms = list(words)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(terms), pa.string()),
                    pa.array([source] * len(terms), pa.string()),
                    pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array(words.values(), pa.int64()),
                    pa.array([docs[lang, source][term] for term in terms], pa.int64()),
                ],
                names=["lang", "source", "term", "n", "docs"],
            )

    total, docs, held = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            words = text.as_py().encode().translate(TERM_BYTES).split()
            found = total[lang, source]
            held -= len(found)
            found.update(words)
            held += len(found)
            docs[lang, source].update(set(words))
            if held > HELD_TERMS:
                yield from summed()
                total.clear()
                docs.clear()
                held = 0
    yield from summed()


def share(count: Column, words: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``count`` of ``words`` occurrences of ``terms`` terms, in billionths."""
    part = F.call_function("div", (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), F.greatest(words + SMOOTHING * terms, F.lit(1)).cast("decimal(20,0)"))
    return part + 1


def common_terms(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Terms found in enough documents of their language, and the word counts of all sources.

    The first table has ``lang, term, n`` and ``sources``, the ordered ``source, n`` that have them; the second
    ``lang, source, words, lang_words, terms``, also for sources without any of these terms.
    """
    # Tasks have summed their terms; one exchange serves all sums from here on.
    counts = docs.mapInArrow(term_counts, COUNTS).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    common = counts.withColumn("docs", F.sum("docs").over(Window.partitionBy("lang", "term"))).where(F.col("docs") >= LEAST_DOCUMENTS)
    terms = written(common.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources")))
    words = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("words"))
    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_words"), F.count(F.lit(1)).alias("terms"))
    groups = docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(langs, "lang", "left")
    return terms, written(groups.na.fill(0))


def term_shares(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, term``, the term's share ``p`` there and the language's share ``q``."""
    return (
        terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources"))
        .join(groups, ["lang", "source"])
        .select(
            "lang", "source", "term",
            share(F.col("n"), F.col("words"), F.col("terms")).alias("p"),
            share(F.col("lang_n"), F.col("lang_words"), F.col("terms")).alias("q"),
        )
    )


def tree_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a node and an ancestor of the pattern tree, each with the number of terms below the node.

    Paths arrive in order, so the tree is walked from branch to branch and only
    the current path is held. A pair without ``other`` stands for the node alone.
    """

    def summed() -> pa.RecordBatch:
        rows = [(lang, *node, *above, n) for (lang, node, above), n in pairs.items()]
        kinds = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
        columns = zip(*rows) if rows else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "n", "other", "other_n", "terms"])

    def leave(depth: int) -> None:
        while len(path) > depth:
            node, terms = path.pop(), below.pop()
            if below:
                below[-1] += terms
            for above in (ALONE, *path):
                pairs[branch, node, above] += terms

    pairs, path, below, branch = Counter(), [], [], None
    for batch in batches:
        for lang, terms, sources, counts in zip(*(batch[name].to_pylist() for name in ("lang", "terms", "names", "counts"))):
            row = list(zip(sources, counts))
            shared = next((k for k, (a, b) in enumerate(zip(row, path)) if a != b), min(len(row), len(path))) if lang == branch else 0
            leave(shared)
            branch = lang
            path += row[shared:]
            below += [0] * (len(row) - shared)
            below[-1] += terms
            if len(pairs) > HELD_PAIRS:
                yield summed()
                pairs.clear()
    leave(0)
    yield summed()


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, other, value`` for all ordered pairs of different sources of a language."""
    paths = terms.groupBy("lang", "sources").agg(F.count(F.lit(1)).alias("terms"))
    # Branches that part after the third node can be walked by different tasks.
    paths = paths.repartition("lang", F.slice("sources", 1, 3)).sortWithinPartitions("lang", "sources")
    pairs = written(
        paths.select("lang", "terms", F.col("sources.source").alias("names"), F.col("sources.n").alias("counts")).mapInArrow(tree_pairs, PAIRS)
        .groupBy("lang", "source", "n", "other", "other_n").agg(F.sum("terms").alias("found"))
    )

    def shares(name: str) -> DataFrame:
        """The groups as one side of a pair, with the share of a missing term."""
        return groups.select("lang", F.col("source").alias(name), F.col("words").alias(f"{name}_words"), "terms", share(F.lit(0), F.col("words"), F.col("terms")).alias(f"no_{name}"))

    a, b = shares("source"), shares("other").drop("terms")
    p, q = share(F.col("n"), F.col("source_words"), F.col("terms")), share(F.col("other_n"), F.col("other_words"), F.col("terms"))
    no_p, no_q = F.col("no_source"), F.col("no_other")
    both = pairs.where("other is not null").join(a, ["lang", "source"]).join(b, ["lang", "other"])
    both = both.select("lang", "source", "other", (F.col("found") * (F.abs(p - q) - F.abs(p - no_q) - F.abs(no_p - q) + F.abs(no_p - no_q))).alias("value"))
    one = pairs.where("other is null").drop("other").join(a, ["lang", "source"]).join(b, "lang").where("source != other")
    one = one.select("lang", "source", "other", (F.col("found") * (F.abs(p - no_q) - F.abs(no_p - no_q))).alias("value"))
    none = a.join(b, "lang").where("source < other").select("lang", "source", "other", (F.col("terms") * F.abs(no_p - no_q)).alias("value"))
    distances = (
        both.unionByName(one).unionByName(none)
        .groupBy("lang", F.least("source", "other").alias("source"), F.greatest("source", "other").alias("other"))
        .agg(F.sum("value").alias("value"))
    )
    return distances.unionByName(distances.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks the language's other sources by their distance, part
    ``term`` the 50 terms that the source uses most above the language's share.
    Null texts, languages and sources count as empty ones, which are groups
    like others. Repeated rows count each. A source without common terms has
    pairs but no terms; the only source of a language without them has no rows.
    """
    docs = docs.select(*(text_or_empty(c).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    terms, groups = common_terms(docs)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(terms, groups).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    above = (
        term_shares(terms, groups).where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= TOP_TERMS)
    )
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(above)


def document_sources(spark, source_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(documents(spark, source_dir))
