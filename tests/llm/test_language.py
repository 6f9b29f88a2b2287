"""Language identification: the best path against all paths, and mixed texts."""

from __future__ import annotations

import itertools

import numpy as np

from tests.llm.rows import TEXTS, docs
from tidemark.llm import language

# Made-up sentences, varied to give the model some text.
SAMPLES = {
    "de": "der schnelle fuchs springt über den faulen hund und schläft dann in der sonne".split(),
    "en": "the quick brown fox jumps over the lazy dog and then sleeps in the sun".split(),
    "ru": "быстрая лиса прыгает через ленивую собаку и спит на солнце".split(),
}


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    counts = np.array([3, 0, 5, 1])
    scores = rng.normal(size=(9, 3)) * 3
    labels = language.viterbi(scores, counts, 2.0)
    start = 0
    for n in counts:
        def worth(path, start=start):
            return sum(scores[start + i, k] for i, k in enumerate(path)) - 2.0 * sum(a != b for a, b in itertools.pairwise(path))

        assert tuple(labels[start : start + n]) == max(itertools.product(range(3), repeat=int(n)), key=worth)
        start += n


def test_mixed_text_is_labelled_in_stretches(spark):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.permutation(words)), lang) for i in range(60) for lang, words in SAMPLES.items()]
    model = language.learn(spark.createDataFrame([*rows, (1, None, "en"), (2, "x", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en", "ru"]
    mixed = " ".join(SAMPLES["en"]) + " " + " ".join(SAMPLES["de"]) + " " + " ".join(SAMPLES["ru"])
    texts = [None, "", "12 34 !", mixed, " ".join(SAMPLES["de"])]
    found = [r[1:] for r in sorted(language.languages(docs(spark, texts), model).collect())]
    assert found[:3] == [("und", 0.0, "")] * 3
    german, russian = mixed.index("der schnelle"), mixed.index("быстрая")
    assert found[3][2] == f"en:0,de:{german},ru:{russian}"
    assert found[4][:2] == ("de", 1.0)
    assert language.languages(docs(spark, TEXTS), model).count() == len(TEXTS)
    unlearned = language.learn(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language.languages(docs(spark), unlearned).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rows = [(i, " ".join(SAMPLES["en"]), "en") for i in range(3000)] + [(3000, " ".join(SAMPLES["de"]), "de"), (3001, " ".join(SAMPLES["ru"]), "ru")]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 20)
    assert model.languages == ["de", "en", "ru"]
