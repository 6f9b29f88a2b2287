"""Personal data: fixed patterns against plain searches, and the segment model (all data made up)."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.rows import TEXTS, docs
from tidemark.llm import personal_data as pii


def by_hand(text: str) -> list[tuple[int, int, int]]:
    def digits(m):
        return [int(d) for d in m[0] if d in "0123456789"]

    def card(m):
        d = digits(m)
        return 13 <= len(d) <= 19 and sum(x if i % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for i, x in enumerate(d[::-1])) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", card),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, (rule, fits) in enumerate(rules) for m in re.finditer(rule, text) if fits(m)]


def test_patterns_equal_plain_searches():
    rng = random.Random(4)
    bits = ["a@b.cc", "@", "x.y-z@", "d.e", "10.0.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8", "..", "4111 1111 1111 1111", "4111111111111111", "-", " ", "+49 (30) 123-45678", "+1", "7", "12", "é", "+", ".", "\n", "00000000255.1.1.1"]
    for _ in range(20_000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(1, 7)))
        assert pii.patterns(text) == by_hand(text), text
    assert pii.patterns("a" * 300_000 + "1" * 4000 + " ") == []


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    forms = [
        lambda: f"write to {rng.choice('abcd')}x.{number(2)}@mail{number(1)}.example.com now", lambda: f"host {number(2)}.{number(2)}.{number(1)}.{number(2)} is up",
        lambda: f"call +{number(1)} ({number(3)}) {number(3)}-{number(4)} today", lambda: f"in {number(4)} there were {number(2)} of them", lambda: "no data here", lambda: "paid with 4111111111111111 once",
    ]
    return pii.fit(docs(spark, [rng.choice(forms)() for _ in range(300)]))


def test_model_adds_to_the_patterns(spark, model):
    texts = [*TEXTS, "cards 4111111111111111 4111111111111111 both", "in 1999 there were 12 of them", "mail ax.12@mail3.example.com"]
    found = {r.doc_id: r for r in pii.personal_data(docs(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        fixed = by_hand(text or "")
        assert found[i].base == pii.spelled(fixed)
        assert set(filter(None, found[i].base.split(","))) <= set(found[i].spans.split(","))
        assert (found[i].n_email, found[i].n_ip, found[i].n_card, found[i].n_phone) == tuple(sum(s[0] == k for s in fixed) for k in range(4))
    assert found[len(TEXTS)].base == ""  # two numbers in a row are too long for the pattern
    assert "card:" in found[len(TEXTS)].spans
    assert found[len(TEXTS) + 1].spans == ""


def test_common_variants_are_learned(spark):
    rng = random.Random(8)
    number = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    national = lambda: f"{number(3)} {number(3)} {number(4)}"
    forms = [lambda: f"call +{number(1)} {national()} today", lambda: f"call {number(1)} {national()} today", lambda: f"since 2021-0{number(1)}-1{number(1)} there were {number(2)}"]
    learned = pii.fit(docs(spark, [forms[i % 3]() for i in range(300)]))
    held_out = [f"{number(1)} {national()}" for _ in range(50)]
    right = sum((3, 5, 5 + len(n)) in pii.find(f"ring {n} now", learned)[1] for n in held_out)
    assert right >= 45
    assert pii.find("since 2022-03-14 there were 17 of 2500", learned)[1] == []


def test_long_document_does_not_fill_the_sample(spark):
    first = spark.range(100).selectExpr("min_by(id, xxhash64(id, 5))").first()[0]
    texts = ["call +1 (555) 123-4567 today"] * 100
    texts[first] = "about 12 " * 4000
    assert pii.fit(docs(spark, texts)).weights


def test_nothing_to_learn_from(spark):
    model = pii.fit(docs(spark).where("false"))
    assert pii.find("4111 1111 1111 1111 or 12", model) == ([(2, 0, 19)], [(2, 0, 19)])


def test_each_region_meets_the_spans_that_overlap_it(monkeypatch):
    # A made-up log; the stand-in model adds every region that it is asked about.
    text = "".join(f"{i} from 10.0.{i % 300}.7 call +49 30 {1000000 + i} or 030 {1000000 + i}\n" for i in range(400))
    fixed, asked = pii.patterns(text), []
    monkeypatch.setattr(pii.Lattice, "of", staticmethod(lambda text, start, end: (start, end)))

    class Model:
        def decode(self, region):
            asked.append(region)
            return [(0, *region)]

    _, spans = pii.find(text, Model())
    near = {r: [s for s in fixed if s[1] < r[1] and s[2] > r[0]] for r in pii.regions(text)}
    expected = [r for r, found in near.items() if not found or sum(s[2] - s[1] for s in found) < r[1] - r[0] - 6]
    assert asked == expected and asked
    assert spans == sorted(fixed + [(0, *r) for r in asked if not near[r]])
