"""Quality rules: a decision list learned from labelled documents.

Sequential covering grows one conjunction of thresholds at a time on two
thirds of the labelled documents, prunes it on the rest, keeps it if it is
precise enough there, and goes on with the documents that no rule covers yet.
The rules become one ordered conditional expression over text statistics, so
that applying them is part of the scan of the documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import SPACE_CHARS, documents, text_or_empty, written

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# At most so many labelled documents, drawn by a hash of their ids, are learned from.
LABELLED_SAMPLE = 20_000
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.95
MIN_COVERED = 10
CUTS = 40

# Statistics a rule may test, as SQL over the columns of text_statistics.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words": "double(n_words)",
}
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents' columns and the statistics of their whole texts (null: empty).

    The text is not shuffled. Repeated three-word windows are found by sorting
    a text's window hashes; a word counts once, however many windows hold it.
    """
    text = text_or_empty(text_col)
    without = lambda chars: F.length(text) - F.length(F.regexp_replace(text, chars, ""))
    df = docs.withColumns({
        "_words": F.array_remove(F.split(text, f"[{SPACE_CHARS}]+"), ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE_CHARS}]")),
    })
    # A window's hash and place in one number; the place takes only the bits that the text's length needs.
    # The hash loses these bits, so the few windows that seem to repeat are compared again by whole hashes.
    df = df.withColumn("_hash_bits", F.expr("coalesce(-shiftleft(1L, length(bin(size(_words)))), 0L)"))
    hashed = lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
    window = lambda i: hashed(i).bitwiseAND(F.col("_hash_bits")).bitwiseOR(i)
    starts = F.slice(F.sequence(F.lit(0), F.size("_words")), 1, F.greatest(F.size("_words") - 2, F.lit(0)))
    df = df.withColumn("_windows", F.sort_array(F.transform(starts, window)))
    differs = lambda w, j: F.coalesce(w.bitwiseXOR(F.get("_windows", j)).bitwiseAND(F.col("_hash_bits")) != 0, F.lit(True))
    df = df.withColumn("_repeats", F.filter("_windows", lambda w, j: ~(differs(w, j + 1) & differs(w, j - 1))))
    place = lambda w: w.bitwiseAND(F.bitwise_not(F.col("_hash_bits"))).cast("int")
    df = df.withColumn("_repeats", F.sort_array(F.transform("_repeats", lambda w: F.struct(hashed(place(w)).alias("hash"), place(w).alias("at")))))
    same = lambda w, j: F.coalesce(w.hash == F.get("_repeats", j).hash, F.lit(False))
    df = df.withColumn("_repeats", F.sort_array(F.filter("_repeats", lambda w, j: same(w, j + 1) | same(w, j - 1)).getField("at")))
    covered = F.transform("_repeats", lambda at, k: F.least(F.lit(3), F.get("_repeats", k + 1) - at))
    statistics = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": without(r"[#*$%&|<>]+").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b),
        "n_lines": F.size("_lines").cast("long"),
        "n_capitals": without("[A-Z]+").cast("long"),
    }
    # Generated columns, so that a filter on them is not moved below and does not compute them again.
    return df.select(*docs.columns, F.inline(F.array(F.struct(*[c.alias(n) for n, c in statistics.items()]))))


def base_failed() -> Column:
    """Too few words, or mostly repeated ones."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _all(rule: Rule) -> Column:
    column = F.lit(True)
    for condition in rule:
        column = column & condition.column()
    return column


def _gain(bad: float, good: float, bad0: float, good0: float) -> float:
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad0 / (bad0 + good0))) if bad else 0.0


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """Add the condition of highest information gain until no good document is covered."""
    rule: Rule = ()
    names = list(cuts)
    while len(rule) < MAX_CONDITIONS:
        # Documents per feature and range between cuts: a few hundred rows at most.
        counts = rows.where(_all(rule)).select("bad", F.posexplode("ranges")).groupBy("pos", "col").agg(
            F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
        ).collect()
        bad, good = (sum(r[k] for r in counts if r["pos"] == 0) for k in ("bad", "good"))
        if not bad or not good:
            break
        best: tuple[float, Condition | None] = (0.0, None)
        for at, name in enumerate(names):
            for k, cut in enumerate(cuts[name]):
                below = [r for r in counts if r["pos"] == at and r["col"] <= k]
                b, g = sum(r["bad"] for r in below), sum(r["good"] for r in below)
                for above, b, g in ((False, b, g), (True, bad - b, good - g)):
                    gain = _gain(b, g, bad, good) if b >= MIN_COVERED else 0.0
                    if gain > best[0]:
                        best = (gain, Condition(name, above, cut))
        if best[1] is None:
            break
        rule += (best[1],)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, float, int]:
    """The shortest beginning of the rule with the best worth on unseen documents."""
    heads = [rule[: k + 1] for k in range(len(rule))]
    counts = rows.agg(*[F.count_if(wanted & _all(h)) for h in heads for wanted in (F.col("bad"), ~F.col("bad"))]).first()
    counts = list(zip(counts[::2], counts[1::2], strict=True))
    worth = [(bad - good) / max(bad + good, 1) for bad, good in counts]
    k = worth.index(max(worth))
    bad, good = counts[k]
    return heads[k], bad / max(bad + good, 1), bad


def learn_rules(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules for low quality from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Documents that already fail the fixed minimum are left out. Labels that are
    null or have no document are ignored; without usable labels there are no
    rules and only the fixed minimum applies.
    """
    sample = (
        labels.where("doc_id is not null and quality is not null").select(F.col("doc_id").alias("_labelled"), (F.col("quality") == 0).alias("bad"))
        .orderBy(F.xxhash64("_labelled"), "_labelled").limit(LABELLED_SAMPLE)
    )
    # The sample's bound makes the broadcast safe: 20,000 rows of an id and a flag.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_labelled"))
    rows = written(text_statistics(labelled).where(~base_failed()).select("bad", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("unseen"), *STATISTICS))
    probs = [k / CUTS for k in range(1, CUTS)]
    quantiles = rows.agg(*[F.percentile_approx(F.expr(e), probs) for e in FEATURES.values()]).first()
    # Halfway between quantiles, so that a threshold keeps its distance from both sides.
    cuts = {f: [(a + b) / 2 for a, b in pairwise(sorted(set(q or [])))] for f, q in zip(FEATURES, quantiles, strict=True)}
    place = lambda f: F.size(F.filter(F.array(*[F.lit(c) for c in cuts[f]]).cast("array<double>"), lambda c: c < F.expr(FEATURES[f])))
    rows = written(rows.withColumn("ranges", F.array(*[place(f) for f in cuts])))
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        rule = _grow(rows.where("not unseen"), cuts)
        if not rule:
            break
        rule, precision, covered = _prune(rows.where("unseen"), rule)
        if precision < MIN_PRECISION or not covered:
            break
        rules.append(rule)
        rows = rows.where(~_all(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The first reason to reject a document, null for a document to keep."""
    column = F.when(base_failed(), F.lit("minimum"))
    for rule in rules:
        column = column.when(_all(rule), F.lit(" and ".join(map(str, rule))))
    return column


def judged(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed``, ``kept`` and ``reason`` of every document."""
    return text_statistics(docs.select("doc_id", "text")).select(
        "doc_id", *STATISTICS[:5], base_failed().alias("base_failed"), verdict(rules).isNull().alias("kept"), verdict(rules).alias("reason")
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    return text_statistics(docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("text"))).where(
        verdict(learn_rules(docs, labels)).isNull()
    ).select("row.*")


def document_quality(spark, source_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs = documents(spark, source_dir)
    return judged(docs, learn_rules(docs, spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")))
