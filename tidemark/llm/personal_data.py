"""Personal data in texts: fixed patterns, and a segment model for their variants.

The patterns find e-mail and IP addresses, card and phone numbers in their
usual forms. A semi-Markov conditional random field, fitted on what the
patterns find and on the same data written in other ways, then scores whole candidate spans in the surroundings of digits
and at signs, and a dynamic program over spans of bounded length chooses their
boundaries and kinds together. Its spans are added where no pattern matched.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import documents, text_or_empty

KINDS = ("email", "ip", "card", "phone")
OUTSIDE = len(KINDS)
# The model is fitted on at most so many regions of the texts, one of each before a second of any.
TRAINING_REGIONS = 3000
TRAINING_FORMS = 150
MAX_PARTS = 16
EPOCHS = 15
RATE = 0.5
# What speaks for "no entity" before anything is learned.
DOUBT = 0.1
DECAY = 0.002

LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9.]+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
PART = re.compile(r"[A-Za-z]+|[0-9]+|.", re.DOTALL)
MARKED = re.compile(r"[0-9@]")

# Numbers that may be written data which no pattern knows, and dates, which are none.
ALIKE = re.compile(r"(?:[0-9][\x20()./-]{0,3}){9,}")
DATE = re.compile(r"(?:19|20)[0-9]{2}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2(?:19|20)[0-9]{2}")

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Checksum of card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; searched from each at sign, so that time stays linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def patterns(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and start."""
    found = [(0, s, e) for s, e in emails(text)]
    if not re.search("[0-9]", text):
        return found
    for run in DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            found += [(1, m.start(), m.end()) for m in IP.finditer(text, *run.span()) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, m.start(), m.end()))
    found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Runs of words with a digit or an at sign, joined over single spaces."""
    if not MARKED.search(text):
        return
    start = end = -1
    for word in re.finditer(r"\S+", text):
        if not MARKED.search(word[0]):
            continue
        if start >= 0 and word.start() == end + 1 and text[end] == " ":
            end = word.end()
            continue
        if start >= 0:
            yield start, end
        start, end = word.span()
    if start >= 0:
        yield start, end


def span_features(span: str, before: str, after: str) -> list[str]:
    """What the model sees of a whole candidate span and its neighbours."""
    digits = NOT_DIGIT.sub("", span)
    shape = re.sub("[A-Za-z]+", "a", re.sub("[0-9]+", "9", span))
    edges = f"{before.isalnum()}{after.isalnum()}{span[0].isalnum() or span[0] in '+('}{span[-1].isalnum()}"
    return [
        f"digits {min(len(digits), 20)}", f"shape {shape[:24]}", f"edges {edges}", *[f"mark {c}" for c in sorted(set(shape) - {"a", "9"})],
        f"card {13 <= len(digits) <= 19 and luhn(digits)}", f"address {bool(DOMAIN.search(span)) and '@' in span}", "any",
    ]


@dataclass
class Lattice:
    """All candidate spans of a region, by the part they end at."""

    ends: list[list[tuple[int, list[str]]]]  # for each end: first part, features
    offsets: list[int]  # character offset of each part, and the end

    @classmethod
    def of(cls, text: str, start: int, end: int) -> Lattice:
        offsets = [m.start() for m in PART.finditer(text, start, end)] + [end]
        ends = []
        for j in range(1, len(offsets)):
            spans = []
            for i in range(max(0, j - MAX_PARTS), j):
                a, b = offsets[i], offsets[j]
                if i == j - 1 or not (text[a].isspace() or text[b - 1].isspace()):
                    spans.append((i, span_features(text[a:b], text[a - 1 : a], text[b : b + 1])))
            ends.append(spans)
        return cls(ends, offsets)


@dataclass
class SegmentModel:
    """Weights of span features for each kind; spans outside any entity have one part."""

    weights: dict[str, np.ndarray] = field(default_factory=lambda: defaultdict(lambda: np.zeros(OUTSIDE + 1)))

    def scores(self, features: list[str], parts: int) -> np.ndarray:
        total = np.zeros(OUTSIDE + 1)
        total[OUTSIDE] = DOUBT
        for name in features:
            if name in self.weights:
                total = total + self.weights[name]
        if parts > 1:
            total[OUTSIDE] = -np.inf
        return total

    def decode(self, lattice: Lattice) -> list[Span]:
        """The best division of the region into entities and other parts."""
        best, back = [0.0], [(0, OUTSIDE)]
        for j, spans in enumerate(lattice.ends, 1):
            options = []
            for i, features in spans:
                scores = self.scores(features, j - i)
                kind = int(scores.argmax())
                options.append((best[i] + scores[kind], i, kind))
            score, i, kind = max(options)
            best.append(score)
            back.append((i, kind))
        found, j = [], len(lattice.ends)
        while j:
            i, kind = back[j]
            if kind != OUTSIDE:
                found.append((kind, lattice.offsets[i], lattice.offsets[j]))
            j = i
        return found[::-1]

    def learn(self, lattice: Lattice, truth: set[Span], rate: float) -> None:
        """One gradient step on the likelihood of the true division."""
        n = len(lattice.ends)
        scored = [[(i, f, self.scores(f, j - i)) for i, f in spans] for j, spans in enumerate(lattice.ends, 1)]
        forward, backward = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
        total = [[np.logaddexp.reduce(s) for _, _, s in spans] for spans in scored]
        for j in range(1, n + 1):
            forward[j] = float(np.logaddexp.reduce([forward[i] + t for (i, _, _), t in zip(scored[j - 1], total[j - 1], strict=True)]))
        for j in range(n, 0, -1):
            for (i, _, _), t in zip(scored[j - 1], total[j - 1], strict=True):
                backward[i] = float(np.logaddexp(backward[i], t + backward[j]))
        inside = [False] * n
        for _, start, end in truth:
            for k in range(n):
                inside[k] |= start <= lattice.offsets[k] < end
        for j, spans in enumerate(scored, 1):
            for i, features, scores in spans:
                step = -np.exp(forward[i] + scores + backward[j] - forward[n])
                for kind in range(OUTSIDE):
                    step[kind] += (kind, lattice.offsets[i], lattice.offsets[j]) in truth
                step[OUTSIDE] += j - i == 1 and not inside[i]
                if np.abs(step).max() > 1e-3:
                    for name in features:
                        self.weights[name] = self.weights[name] * (1 - DECAY * rate) + rate * step


def apart(spans: list[Span]) -> list[Span]:
    """Spans that overlap no earlier or longer one."""
    kept: list[Span] = []
    for span in sorted(spans, key=lambda s: (s[1], -s[2])):
        if not kept or span[1] >= kept[-1][2]:
            kept.append(span)
    return kept


def variants(kind: int, span: str) -> list[str]:
    """The same data in forms that the patterns do not find.

    Phone numbers lose the plus sign and change their separators; one without
    separators would look like any other number and has no variant.
    """
    if KINDS[kind] in ("email", "ip"):
        name, at, host = span.rpartition("@")
        forms = [name + at + host.replace(".", "[.]"), name + at + host.replace(".", "(.)")]
    elif KINDS[kind] == "card":
        digits = NOT_DIGIT.sub("", span)
        forms = [mark.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for mark in "./"]
    else:
        groups = [g for g in NOT_DIGIT.split(span) if g]
        forms = [span[1:], *[mark.join(groups) for mark in " -."], f"({groups[0]}) {'-'.join(groups[1:])}"] if len(groups) > 2 else []
    return [form for form in dict.fromkeys(forms) if not patterns(form)]


def rewritten(text: str, spans: list[Span], turn: int) -> tuple[str, set[Span]] | None:
    """``text`` with every span in another form, and the new spans; null if one has none."""
    parts, truth, done, length = [], set(), 0, 0
    for kind, start, end in spans:
        forms = variants(kind, text[start:end])
        if not forms:
            return None
        form = forms[turn % len(forms)]
        parts += [text[done:start], form]
        length += start - done
        truth.add((kind, length, length + len(form)))
        length, done = length + len(form), end
    return "".join(parts) + text[done:], truth


def doubtful(text: str) -> bool:
    """Whether a text without a match may still hold personal data, so that it teaches nothing."""
    rest = DATE.sub("|", text)
    return "@" in rest or any(re.search("[^0-9]", m[0].rstrip(" ()./-")) for m in ALIKE.finditer(rest))


def fit(docs: DataFrame, most: int = TRAINING_REGIONS) -> SegmentModel:
    """A segment model from regions of ``docs`` (``doc_id, text``), labelled by the patterns.

    Every region with a match is learned in another form as well. Regions
    without one count as free of personal data only if they hold nothing like it.
    """

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for h, text in zip(batch["h"], batch["text"], strict=True):
                short = [(a, b) for a, b in regions(text) if b - a <= 200]
                rows += [(turn, h, text[max(0, a - 1) : b + 1], a > 0) for turn, (a, b) in enumerate(random.Random(h).sample(short, min(len(short), most)))]
            yield pd.DataFrame(rows, columns=["turn", "h", "region", "inner"])

    marked = docs.select(F.xxhash64("doc_id", F.lit(5)).alias("h"), text_or_empty("text").alias("text")).where("text rlike '[0-9@]'")
    drawn = marked.mapInPandas(sampled, "turn long, h long, region string, inner boolean").orderBy("turn", "h", "region").limit(most).collect()
    # Regions that differ in digits only teach the same; one of each form is enough.
    forms = {}
    for row in drawn:
        found = patterns(row.region)
        if found or not doubtful(row.region):
            forms.setdefault((re.sub("[A-Za-z]", "a", re.sub("[0-9]", "9", row.region)), tuple(found)), (row, apart(found)))
    examples = []
    for turn, (row, found) in enumerate(list(forms.values())[:TRAINING_FORMS]):
        examples += [(row.inner, row.region, set(found)), *[(row.inner, *other) for other in [rewritten(row.region, found, turn)] if found and other]]
    model = SegmentModel()
    lattices = [(Lattice.of(text, int(inner), len(text.rstrip()) if text[-1].isspace() else len(text)), truth) for inner, text, truth in examples]
    for epoch in range(EPOCHS if any(truth for _, truth in lattices) else 0):
        for lattice, truth in lattices:
            model.learn(lattice, truth, RATE / (1 + epoch / 5))
    model.weights = dict(model.weights)
    return model


def find(text: str, model: SegmentModel) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those with the model's additions; both by kind and start."""
    fixed = patterns(text)
    # Regions and spans are walked together, so long texts take time in proportion.
    added, near, coming = [], [], sorted(fixed, key=lambda s: -s[1])
    for start, end in regions(text):
        while coming and coming[-1][1] < end:
            near.append(coming.pop())
        near = [s for s in near if s[2] > start]
        if not near or sum(s[2] - s[1] for s in near) < end - start - 6:
            added += [s for s in model.decode(Lattice.of(text, start, end)) if all(s[2] <= f[1] or s[1] >= f[2] for f in near)]
    return fixed, sorted(fixed + added)


def spelled(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def personal_data(docs: DataFrame, model: SegmentModel) -> DataFrame:
    """``doc_id``, counts of the patterns' spans by kind, ``base`` and ``spans`` of every whole text.

    Both lists read ``kind:start:end``, in code points, end exclusive. Null
    texts are empty; repeated rows get equal results; other columns are ignored.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base string, spans string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                fixed, every = find(text, model)
                rows.append([sum(s[0] == k for s in fixed) for k in range(len(KINDS))] + [spelled(fixed), spelled(every)])
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base", "spans"])

    return docs.select("doc_id", of(text_or_empty("text")).alias("found")).select("doc_id", "found.*")


def document_personal_data(spark, source_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the patterns' spans, and all spans."""
    docs = documents(spark, source_dir)
    found = personal_data(docs, fit(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")
