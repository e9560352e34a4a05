"""Languages, toxicity and credential formats: held-out accuracy on invented corpora."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import ODD_TEXTS, documents, prose
from trailflow.llm import language, secrets, toxicity

#: Syllables of three invented languages.
LANGUAGES = {"aa": "ba ke lo mi nu", "bb": "sch tzu ger ung ein", "cc": "ção nho lha é ou"}


def test_languages_are_learned_from_labelled_texts(spark):
    names = list(LANGUAGES)
    texts = [(k, prose(k, 3 + k % 40, LANGUAGES[names[k % 3]])) for k in range(240)]
    docs = documents(spark, [*((1000 + i if i else i, t) for i, t in ODD_TEXTS), *texts])
    labels = F.when(F.col("doc_id") < 1000, F.element_at(F.array(*map(F.lit, names)), (F.col("doc_id") % 3 + 1).cast("int")))
    learned = docs.withColumn("lang", labels).where("doc_id % 5 != 0")
    rows = language.identify_languages(docs, learned).collect()
    assert len(rows) == docs.count()
    tested = [r for r in rows if r.doc_id is not None and r.doc_id < 1000 and r.doc_id % 5 == 0]
    assert np.mean([r.lang_pred == names[r.doc_id % 3] for r in tested]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {1001, 1002, 1003}
    unlabelled = language.identify_languages(docs, docs)
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}
    assert language.identify_languages(documents(spark, []), learned).count() == 0


def test_folded_weights_equal_the_kernel_over_landmarks():
    """Scores from gram weights are those of the kernel expansion over all training texts."""
    texts = [prose(k, 20, s) for k, s in enumerate([*LANGUAGES.values()] * 4)]
    model = language.fit(texts, [*LANGUAGES] * 4)
    grams = [set(language.gram_slots(t).tolist()) for t in texts]
    kernel = np.array([[len(a & b) / math.sqrt(len(a) * len(b)) for b in grams] for a in grams])
    features = language.presence([language.gram_slots(t) for t in texts])
    assert np.allclose(features @ features.T, kernel, atol=1e-5)
    assert [model.languages[k] for k in model.scores(texts).argmax(axis=1)] == [*LANGUAGES] * 4


def test_nearest_examples_equal_comparing_all():
    rng = np.random.default_rng(3)
    terms = 40
    vectors = [
        toxicity.unit_vector({int(t): int(rng.integers(1, 5)) for t in rng.choice(terms, rng.integers(1, 6))}, np.linspace(1, 4, terms))
        for _ in range(700)
    ]
    index = toxicity.BlockMaxIndex(vectors, terms)
    for query in vectors[::7]:
        cosines = [sum(w * v.get(t, 0.0) for t, w in query.items()) for v in vectors]
        best = sorted((c for c in cosines if c > 0), reverse=True)[:15]
        found = index.nearest(query, 15)
        assert np.allclose([c for c, _ in found], best)
        assert all(abs(cosines[k] - c) < 1e-9 for c, k in found)


def test_toxic_documents_are_found_by_their_words(spark):
    # The insults are made up for the test.
    insults = ["grumblewort", "snorkface", "blunderpate"]
    rng = random.Random(4)
    texts = []
    for k in range(300):
        words = prose(k, 60).split()
        if k % 6 == 0:
            words[rng.randrange(60)] = rng.choice(insults) + rng.choice(["", "s", "ish"])
        texts.append((k, " ".join(words)))
    docs = documents(spark, [*((1000 + i if i else i, t) for i, t in ODD_TEXTS), *texts])
    labelled = docs.where("doc_id < 1000 and doc_id % 5 != 0").withColumn("toxic", (F.col("doc_id") % 6 == 0).cast("int"))
    rows = toxicity.score_toxicity(docs, labelled).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    tested = [r for r in rows if r.doc_id is not None and r.doc_id < 1000]
    assert all(r.predicted == (r.doc_id % 6 == 0) for r in tested)
    assert all(r.evidence[0].toxic for r in tested if r.predicted)
    for few in (labelled.limit(0), labelled.where("toxic = 0"), labelled.withColumn("toxic", F.lit(None))):
        assert {r.predicted for r in toxicity.score_toxicity(docs, few).collect()} == {0}
    assert toxicity.score_toxicity(documents(spark, []), labelled).count() == 0


def fake(rng: random.Random, signs: str, length: int) -> str:
    return "".join(rng.choice(signs) for _ in range(length))


def test_secrets_by_pattern_and_by_format(spark):
    # All credentials here are random strings made up for the test.
    rng = random.Random(8)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "0123456789abcdef"
    texts = [(k, f"é {prose(k, 5)} token: '{fake(rng, lower, 20)}' and AKIA{fake(rng, upper, 16)}") for k in range(80)]
    texts += [(100 + k, f"order-2021-final-report-{k} {prose(k, 5)}") for k in range(80)]
    texts += [(200, f"see {fake(rng, lower, 20)} there"), (201, "secret=token: abcdefg Password = 'x' API_KEY:abcdef")]
    docs = documents(spark, [*((1000 + i if i else i, t) for i, t in ODD_TEXTS), *texts])
    rows = {r.doc_id: r.secrets for r in secrets.find_secrets(docs).collect()}
    for doc, text in texts[:80]:
        kinds = [(s.kind, s.learned) for s in rows[doc]]
        assert kinds == [("assign", False), ("access", False)]
        assert text[rows[doc][1].start : rows[doc][1].end].startswith("AKIA")
    assert all(rows[k] == [] for k in range(100, 180))
    assert [(s.kind, s.start, s.end, s.learned) for s in rows[200]] == [("format", 4, 24, True)]
    assert [(s.kind, s.start) for s in rows[201]] == [("assign", texts[-1][1].index("API_KEY"))]
    assert all(rows[1000 + i] == [] for i, _ in ODD_TEXTS if i)
    assert secrets.find_secrets(documents(spark, [])).count() == 0


def test_many_unlabelled_credentials_are_found_by_format(spark):
    # All credentials and card numbers here are random strings made up for the test.
    rng = random.Random(9)
    lower, digits = "0123456789abcdef", "0123456789"
    texts = [(k, f"{prose(k, 5)} token: {fake(rng, lower, 20)}") for k in range(200)]
    texts += [(1000 + k, f"see {fake(rng, lower, 20)} there") for k in range(1500)]
    texts += [(3000 + k, f"order-2021-final-report-{k} card {fake(rng, digits, 16)}") for k in range(80)]
    rows = {r.doc_id: r.secrets for r in secrets.find_secrets(documents(spark, texts)).collect()}
    found = [[(s.start, s.end) for s in rows[1000 + k]] == [(4, 24)] for k in range(1500)]
    assert np.mean(found) > 0.95
    assert all(rows[3000 + k] == [] for k in range(80))


def test_long_credentials_are_reported_to_their_end(spark):
    # All credentials here are random strings made up for the test.
    rng = random.Random(10)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    texts = [(k, f"{prose(k, 5)} token: {fake(rng, upper, 60)}") for k in range(200)]
    texts += [(1000, f"see {fake(rng, upper, 700)} there")]
    rows = {r.doc_id: r.secrets for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert [(s.kind, s.start, s.end) for s in rows[1000]] == [("format", 4, 704)]
