"""Language of documents and of the stretches within them.

Every word gets a score per language from its character trigrams. Its script
leaves only the languages that use it. A Viterbi pass over a text's words,
with a penalty for each change of language, labels the text in stretches; the
language with most letters names the document.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import documents, written

UNKNOWN = "und"
BUCKETS = 1 << 15
# The model is fitted on about so many labelled documents of each language, drawn by a
# hash of their ids; a language that has fewer is learned from all of them.
TRAINING_DOCUMENTS = 20_000
SWITCH_PENALTY = 12.0
# A language uses a script if this share of its letters is in it.
SCRIPT_SHARE = 0.001
CHUNK_CHARACTERS = 3_000_000

# First code points of script ranges; ranges of equal name are one script.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x30000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@dataclass
class Words:
    """The words of several texts: runs of letters, with their trigram buckets."""

    buckets: np.ndarray  # of each letter
    first: np.ndarray  # index of each word's first letter
    letters: np.ndarray  # number of letters of each word
    start: np.ndarray  # character position of each word in its text
    text: np.ndarray  # text of each word
    script: np.ndarray  # of each word, by its first letter


def words_of(texts: list[str]) -> Words:
    """Lowered words of ``texts``, in order."""
    lowered = [t.lower() if len(t.lower()) == len(t) else "".join(c.lower()[0] for c in t) for t in texts]
    points = np.frombuffer(("\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = _letters()[points]
    kept = np.where(is_letter, points, 0)
    before, after = np.concatenate(([0], kept[:-1])).astype(np.uint32), np.concatenate((kept[1:], [0])).astype(np.uint32)
    mixed = kept * np.uint32(2654435761) ^ before * np.uint32(2246822519) ^ after * np.uint32(3266489917)
    at = np.flatnonzero(is_letter)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in lowered]))).astype(np.int64)
    word_at = at[first]
    text = np.searchsorted(begins, word_at, "right") - 1
    script = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])[np.searchsorted([p for p, _ in SCRIPTS], points[word_at], "right") - 1]
    return Words((mixed[at] >> 8) % BUCKETS, first, np.diff(first, append=len(at)), word_at - begins[text], text, script)


@dataclass
class LanguageModel:
    """Log shares of trigram buckets per language, and the scripts each language uses."""

    languages: list[str]
    scores: np.ndarray  # bucket x language
    scripts: np.ndarray  # script x language

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.first):
            return np.zeros((0, len(self.languages)), np.float32)
        sums = np.add.reduceat(self.scores[words.buckets], words.first, axis=0)
        allowed = self.scripts[words.script]
        # A script that no language uses narrows nothing.
        return np.where(allowed | ~allowed.any(axis=1, keepdims=True), sums, sums - 1e4)


def viterbi(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word; ``counts`` are the words of each text.

    All texts advance together, one word at a time, the longest ones first.
    """
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    steps = int(counts.max(initial=0))
    active = np.searchsorted(-counts[order], -np.arange(steps), "left")  # texts with more than t words
    came = np.zeros(scores.shape, np.int16)
    best = np.zeros((len(counts), scores.shape[1]), np.float64)
    same = np.arange(scores.shape[1], dtype=np.int16)
    for t in range(steps):
        n = active[t]
        now = best[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty
        came[starts[:n] + t] = np.where(now >= switched, same, top[:, None])
        best[:n] = np.maximum(now, switched) + scores[starts[:n] + t]
    labels = np.zeros(len(scores), np.int16)
    state = best.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        labels[starts[:n] + t] = state[:n]
        state[:n] = came[starts[:n] + t, state[:n]]
    return labels


def identify(texts: list[str], model: LanguageModel, penalty: float = SWITCH_PENALTY) -> list[tuple[str, float, str]]:
    """``language, share of letters, stretches`` of each text; stretches as ``language:start``."""
    words = words_of(texts)
    labels = viterbi(model.word_scores(words), np.bincount(words.text, minlength=len(texts)), penalty)
    width = len(model.languages)
    letters = np.bincount(words.text * width + labels, words.letters, len(texts) * width).reshape(-1, width)
    changes = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    stretches: list[list[str]] = [[] for _ in texts]
    for text, label, start in zip(words.text[changes].tolist(), labels[changes].tolist(), words.start[changes].tolist(), strict=True):
        stretches[text].append(f"{model.languages[label]}:{start}")
    total = letters.sum(axis=1)
    return [
        (model.languages[k], float(row[k] / n), ",".join(s)) if n else (UNKNOWN, 0.0, "")
        for row, k, n, s in zip(letters, letters.argmax(axis=1), total, stretches, strict=True)
    ]


def chunks(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts with a bounded number of characters together, one text at least."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > CHUNK_CHARACTERS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def learn(labelled: DataFrame, documents_wanted: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """A model from ``doc_id, text, lang``; rows without text or language are ignored.

    ``documents_wanted`` bounds the sample of each language.

    Trigrams are counted per partition and summed by Spark; the driver gets at
    most one number for each language and bucket.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    shares = rows.groupBy("lang").agg(F.least(F.lit(1.0), documents_wanted / F.count(F.lit(1))).alias("share"))
    sample = rows.join(F.broadcast(shares), "lang").where(F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(3)), 11) <= F.col("share") * 2.0**53)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                for part in chunks(group["text"].tolist()):
                    words = words_of(part)
                    found = np.concatenate((np.bincount(words.buckets, minlength=BUCKETS), np.bincount(words.script, words.letters, len(SCRIPT_NAMES))))
                    sums[lang] = sums.get(lang, 0) + found
        for lang, found in sums.items():
            at = np.flatnonzero(found)
            yield pd.DataFrame({"lang": lang, "place": at, "n": found[at].astype(np.int64)})

    counted = written(sample.select("text", "lang").mapInPandas(count, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))).toPandas()
    languages = sorted(counted["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    table[counted["place"], counted["lang"].map(languages.index).astype(int)] = counted["n"]
    trigrams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), scripts > SCRIPT_SHARE * scripts.sum(axis=0))


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, stretches`` of every whole text.

    ``score`` is the share of letters in the named language. Texts that are
    null or have no letter are ``und`` with score 0, and so is every text when
    the model knows no language. Only the text is looked at.
    """

    @F.pandas_udf("lang_pred string, score double, stretches string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = ["" if t is None else t for t in batch]
            found = [x for part in chunks(texts) for x in identify(part, model)] if model.languages else [(UNKNOWN, 0.0, "")] * len(texts)
            yield pd.DataFrame(found, columns=["lang_pred", "score", "stretches"])

    return docs.select("doc_id", of("text").alias("found")).select("doc_id", "found.*")


def document_languages(spark, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = languages(docs.select("doc_id", "text"), learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "stretches")
