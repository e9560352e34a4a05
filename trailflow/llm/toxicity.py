"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents is searched for terms that speak for toxicity: words and
word stems found far more often in toxic documents. Documents become TF-IDF vectors over these
terms, with document frequencies counted over the whole corpus. The labelled examples stand in an
inverted index cut into blocks; for each term and block it holds the largest weight. Their sum
bounds any cosine in a block, so blocks are opened from the best bound on until none can hold a
nearer example, and the nearest ones found are exact. They vote with their similarity as weight.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.llm.words import by_slices
from trailflow.runtime import cut_lineage, ship_package

#: Labelled documents to learn from, at most about so many.
SAMPLE = 8000
#: Terms that may speak for toxicity, at most.
TERMS = 1000
#: Chi-squared statistic that a term must reach; chance alone hardly ever does.
SIGNIFICANT = 20.0
#: Terms must also reach this share of the best term's statistic; weaker ones add noise.
TELLING = 0.03
#: Besides whole words, terms are the first letters of words, so that inflected forms match.
STEMS = (4, 5)
NEAREST = 15
#: Examples in a block of the index.
BLOCK = 64
#: Votes that the overall share of toxic examples counts for.
PRIOR_VOTES = 3.0
#: Words whose terms a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000

LETTERS = re.compile(r"[^\W\d_]+")


class WordTerms(dict):
    """Word to the numbers of its terms. Bounded: it empties itself when full."""

    def __init__(self, terms: list[str]) -> None:
        self.numbers = {term: k for k, term in enumerate(terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        forms = {word, *(word[:size] + "*" for size in STEMS if len(word) >= size)}
        found = self[word] = tuple(
            sorted(self.numbers[form] for form in forms if form in self.numbers)
        )
        return found

    def counts(self, text: str) -> Counter[int]:
        """How often each term occurs in a text."""
        found = filter(None, map(self.__getitem__, LETTERS.findall(text.lower())))
        return Counter(term for terms in found for term in terms)


class BlockMaxIndex:
    """Exact nearest examples by cosine, from blocks of postings with their largest weights."""

    def __init__(self, vectors: list[dict[int, float]], terms: int) -> None:
        # Examples with the same strongest term lie together, which makes the bounds tight.
        strongest = [max(v, key=lambda t: (v[t], t)) if v else -1 for v in vectors]
        self.examples = sorted(range(len(vectors)), key=lambda k: (strongest[k], k))
        self.postings: dict[tuple[int, int], tuple[list[int], list[float]]] = {}
        self.largest = np.zeros((terms, len(vectors) // BLOCK + 1))
        for place, example in enumerate(self.examples):
            for term, weight in vectors[example].items():
                block = place // BLOCK
                places, weights = self.postings.setdefault((term, block), ([], []))
                places.append(place)
                weights.append(weight)
                self.largest[term, block] = max(self.largest[term, block], weight)

    def nearest(self, vector: dict[int, float], count: int) -> list[tuple[float, int]]:
        """Cosine and number of the ``count`` nearest examples that share a term, best first."""
        terms = list(vector)
        bounds = np.array([vector[t] for t in terms]) @ self.largest[terms]
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == count and bounds[block] < best[-1][0]:
                break
            scores: dict[int, float] = {}
            for term in terms:
                places, weights = self.postings.get((term, int(block)), ((), ()))
                for place, weight in zip(places, weights, strict=True):
                    scores[place] = scores.get(place, 0.0) + vector[term] * weight
            best += [(score, self.examples[place]) for place, score in scores.items()]
            best = sorted(best, key=lambda x: (-x[0], x[1]))[:count]
        return best


def unit_vector(counts: dict[int, int], rarity: np.ndarray) -> dict[int, float]:
    """TF-IDF weights of length one; empty if there are no terms."""
    weights = {t: (1 + math.log(n)) * rarity[t] for t, n in sorted(counts.items())}
    length = math.sqrt(sum(w * w for w in weights.values()))
    return {t: w / length for t, w in weights.items()}


class ToxicityModel:
    def __init__(
        self,
        terms: list[str],
        rarity: np.ndarray,
        examples: list[tuple[str, bool, dict[int, int]]],
    ) -> None:
        """``examples``: name, whether toxic, and term counts of each labelled document."""
        self.terms, self.rarity = terms, rarity
        plain = [toxic for _, toxic, counts in examples if not counts]
        #: Share of toxic examples among those without any term, and among all.
        self.without = (sum(plain) + 0.1) / (len(plain) + 1)
        self.overall = sum(toxic for _, toxic, _ in examples) / max(len(examples), 1)
        self.examples = [x for x in examples if x[2]]
        self.index = BlockMaxIndex([unit_vector(x[2], rarity) for x in self.examples], len(terms))

    def score(self, counts: dict[int, int]) -> tuple[float, list[dict[str, object]]]:
        """The chance that a document with these term counts is toxic, and the nearest examples."""
        if not counts or not self.examples:
            return self.without, []
        near = self.index.nearest(unit_vector(counts, self.rarity), NEAREST)
        total = PRIOR_VOTES + sum(cosine for cosine, _ in near)
        toxic = sum(cosine for cosine, k in near if self.examples[k][1])
        evidence = [
            {"example": self.examples[k][0], "toxic": self.examples[k][1], "similarity": cosine}
            for cosine, k in near[:3]
        ]
        return (toxic + PRIOR_VOTES * self.overall) / total, evidence


def text_terms(text: Column) -> Column:
    """The distinct words and stems of a text, as ``WordTerms`` forms them."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))
    words = F.filter(words, lambda w: w != "")

    def stems(size: int) -> Column:
        long = F.filter(words, lambda w: F.length(w) >= size)
        return F.transform(long, lambda w: F.concat(F.substring(w, 1, size), F.lit("*")))

    return F.array_distinct(F.concat(words, *map(stems, STEMS)))


def telling_terms(sample: DataFrame) -> list[str]:
    """The terms most clearly more frequent in toxic rows of ``text, toxic``, best first."""
    sizes = sample.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("t")
    ).first()
    n, t = float(sizes["n"]), float(sizes["t"])
    if not 0 < t < n:
        return []
    seen = sample.select("toxic", F.explode(text_terms(F.col("text"))).alias("term"))
    counts = seen.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("toxic").alias("hits"))
    df, hits = F.col("df").cast("double"), F.col("hits").cast("double")
    beyond = hits * n - df * t
    chi = n * beyond * beyond / (df * (n - df) * t * (n - t))
    best = (
        counts.where((df < n) & (beyond > 0))
        .select("term", chi.alias("chi"))
        .where(F.col("chi") >= SIGNIFICANT)
        .orderBy(F.desc("chi"), "term")
        .limit(TERMS)
        .collect()
    )
    return [row["term"] for row in best if row["chi"] >= TELLING * best[0]["chi"]]


def score_toxicity(
    docs: DataFrame,
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> DataFrame:
    """The id, ``score``, ``predicted`` and ``evidence`` of every document, by its text alone.

    ``labelled`` has the columns named, with label 1 for toxic and 0 for others; rows with a null
    label are passed over, and at most about ``SAMPLE`` rows are drawn by a hash of the id.
    ``score`` is the chance of label 1, ``predicted`` is 1 from 0.5 on, and ``evidence`` lists the
    three nearest examples. Documents without any telling term, null and empty texts among them,
    get the share of toxic examples among labelled documents of that kind. If no toxic or no other
    row is labelled, every document gets the share of toxic rows. Equal texts get equal scores;
    repeated rows and null ids give a row each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    usable = labelled.select(
        labelled[id_column].cast("string").alias("id"),
        F.coalesce(labelled[text_column], F.lit("")).alias("text"),
        labelled[label_column].cast("int").alias("toxic"),
    ).where("toxic in (0, 1)")
    share = min(1.0, SAMPLE / max(usable.count(), 1))
    drawn = F.pmod(F.xxhash64("id", F.lit("toxicity")), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = cut_lineage(usable.where(drawn), "labelled-sample")
    terms = telling_terms(sample)
    texts = docs.select(
        docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text")
    )
    model = ToxicityModel(terms, corpus_rarity(texts, terms), term_counts(sample, terms))
    shared = spark.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = shared.value
        words = worker_terms(model.terms)
        found = [model.score(words.counts(text.as_py())) for text in batch.column(1)]
        scores = [score for score, _ in found]
        evidence = pa.array([near for _, near in found], EVIDENCE)
        predicted = pa.array([int(score >= 0.5) for score in scores], pa.int32())
        return pa.record_batch(
            [batch.column(0), pa.array(scores, pa.float64()), predicted, evidence],
            ["id", "score", "predicted", "evidence"],
        )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        by_slices(score),
        f"id {kind}, score double, predicted int, "
        "evidence array<struct<example: string, toxic: boolean, similarity: double>>",
    ).withColumnRenamed("id", id_column)


EVIDENCE = pa.list_(
    pa.struct([("example", pa.string()), ("toxic", pa.bool_()), ("similarity", pa.float64())])
)
_WORKER: dict[tuple[str, ...], WordTerms] = {}


def worker_terms(terms: list[str]) -> WordTerms:
    """The worker's one memory of words, kept over its tasks as long as the terms are the same."""
    key = tuple(terms)
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = WordTerms(terms)
    return _WORKER[key]


def term_counts(
    sample: DataFrame, terms: list[str]
) -> list[tuple[str, bool, dict[int, int]]]:
    """Id, label and term counts of each sampled row; small, as only telling terms are counted."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = worker_terms(terms)
        found = [words.counts(text.as_py()) for text in batch.column(1)]
        keys = pa.array([list(c) for c in found], pa.list_(pa.int32()))
        values = pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))
        return pa.record_batch(
            [batch.column(0), batch.column(2), keys, values], ["id", "toxic", "terms", "counts"]
        )

    rows = sample.select("id", "text", "toxic").mapInArrow(
        by_slices(count), "id string, toxic int, terms array<int>, counts array<int>"
    )
    return sorted(
        (
            (r["id"] or "", bool(r["toxic"]), dict(zip(r["terms"], r["counts"], strict=True)))
            for r in rows.collect()
        ),
        key=lambda x: (x[0], x[1], sorted(x[2].items())),
    )


def corpus_rarity(texts: DataFrame, terms: list[str]) -> np.ndarray:
    """Inverse document frequency of each term over all rows of ``id, text``."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = worker_terms(terms)
        total = Counter(term for text in batch.column(1) for term in words.counts(text.as_py()))
        total[-1] = batch.num_rows
        return pa.record_batch(
            [pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.int64())],
            ["term", "n"],
        )

    rows = texts.mapInArrow(by_slices(count, 1000), "term int, n bigint")
    found = {r["term"]: r["n"] for r in rows.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n = found.get(-1, 0)
    return np.array([math.log((1 + n) / (1 + found.get(k, 0))) + 1 for k in range(len(terms))])
