"""Language identification by string kernels.

Two texts are as similar as the character n-grams that both contain: the kernel counts common
grams of several lengths (a blended spectrum), once each however often they occur, and normalises
by the texts' own counts. A bounded sample of labelled texts trains the model. Some of it serve as
landmarks, which turn the kernel into coordinates (Nyström's method); ridge regression then fits
one score per language against the rest. As the kernel is linear in gram presence, landmarks and
regression fold into one weight per gram and language, so documents are scored by multiplying
their presence matrix with the weights, batch by batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.llm.words import by_slices
from trailflow.runtime import ship_package

#: Lengths of the n-grams in the blended spectrum.
SPECTRUM = (1, 2, 3, 4)
#: Grams are hashed into 2 ** SLOT_BITS slots.
SLOT_BITS = 16
#: Labelled texts to learn from, for each language at most about so many.
SAMPLE_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 100
RIDGE = 1e-2
#: Languages with fewer labelled texts in the whole table than this are not learned.
FEWEST_TEXTS = 3
UNDETERMINED = "und"


def gram_slots(text: str) -> np.ndarray:
    """The slots of all n-grams in a text, sorted and without repeats.

    Case is ignored, runs of anything but letters count as one space.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letters = LETTERS[np.minimum(points, len(LETTERS) - 1)]
    points = np.where(letters, points, np.uint32(32))
    points = points[letters | np.concatenate([letters[1:], [True]])]
    points = np.concatenate([np.array([32], np.uint32), points, np.array([32], np.uint32)])
    present = np.zeros(2**SLOT_BITS, bool)
    code = np.zeros(len(points), np.uint32)
    for size in range(1, max(SPECTRUM) + 1):
        code = code[: len(points) - size + 1] * np.uint32(0x9E3779B1) + points[size - 1 :]
        if size in SPECTRUM:
            mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * size)
            present[mixed >> np.uint32(32 - SLOT_BITS)] = True
    return np.flatnonzero(present)


#: Whether each code point is a letter; those beyond the common scripts' planes all count as such.
LETTERS = np.array([chr(c).isalpha() for c in range(0x30000)] + [True])


def presence(slots: list[np.ndarray]) -> np.ndarray:
    """One row per text with ones at its slots, scaled to length one."""
    matrix = np.zeros((len(slots), 2**SLOT_BITS), np.float32)
    for row, held in zip(matrix, slots, strict=True):
        row[held] = 1 / np.sqrt(max(len(held), 1))
    return matrix


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    offset: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """A row per text with the chance of each language, by the regression's scores."""
        raw = presence([gram_slots(text) for text in texts]) @ self.weights + self.offset
        odds = np.exp(6 * (raw - raw.max(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, over Nyström coordinates."""
    languages = sorted(set(labels))
    slots = [gram_slots(text) for text in texts]
    chosen: list[int] = []
    for language in languages:
        own = [k for k, label in enumerate(labels) if label == language]
        chosen += own[:LANDMARKS_PER_LANGUAGE]
    landmarks = presence([slots[k] for k in chosen])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    # In slices, as the presence matrix of the whole sample would be large.
    slices = [slots[k : k + 64] for k in range(0, len(slots), 64)]
    coordinates = np.concatenate([presence(part) @ landmarks.T for part in slices]) @ whiten
    centre = coordinates.mean(axis=0)
    targets = np.array([[1.0 if label == x else -1.0 for x in languages] for label in labels])
    # Each language weighs as much as any other, however many texts it has.
    weight = np.array([1 / labels.count(label) for label in labels])[:, None]
    moved = coordinates - centre
    left = moved.T @ (moved * weight) + RIDGE * np.eye(moved.shape[1]) / len(labels)
    mean = (targets * weight).sum(axis=0) / weight.sum()
    solved = np.linalg.solve(left, moved.T @ ((targets - mean) * weight))
    return LanguageModel(
        languages,
        (landmarks.T @ (whiten @ solved)).astype(np.float32),
        (mean - centre @ solved).astype(np.float32),
    )


def labelled_sample(
    labelled: DataFrame, id_column: str, text_column: str, label_column: str
) -> tuple[list[str], list[str]]:
    """About ``SAMPLE_PER_LANGUAGE`` whole texts of each language, chosen by a hash of the id."""
    rows = labelled.select(
        labelled[id_column].cast("string").alias("id"),
        labelled[text_column].alias("text"),
        labelled[label_column].alias("label"),
    ).where(F.col("label").isNotNull() & has_letter(F.col("text")))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for label, count in counts.items():
        if count >= FEWEST_TEXTS:
            wanted = min(1.0, SAMPLE_PER_LANGUAGE / count)
            share = F.when(F.col("label") == label, wanted).otherwise(share)
    drawn = F.pmod(F.xxhash64("id", F.lit("language")), F.lit(1_000_000)) < share * 1_000_000
    sample = sorted(tuple(r) for r in rows.where(drawn).collect())
    return [text for _, text, _ in sample], [label for _, _, label in sample]


def has_letter(text: Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def identify_languages(
    docs: DataFrame,
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> DataFrame:
    """The id, ``lang_pred`` and ``score`` of every document, by its text alone.

    The model learns from ``labelled``, of which it draws a bounded sample. ``score`` is the
    chance of the predicted language, from 0 to 1. Texts without a letter, null and empty ones
    too, get ``und`` with score 0, and so do all texts if nothing is labelled. Equal texts get
    equal results; repeated rows and null ids give a row each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts, labels = labelled_sample(labelled, id_column, text_column, label_column)
    rows = docs.select(
        docs[id_column].alias("id"),
        F.when(has_letter(docs[text_column]), docs[text_column]).alias("text"),
    )
    if not texts:
        return rows.select(
            F.col("id").alias(id_column),
            F.lit(UNDETERMINED).alias("lang_pred"),
            F.lit(0.0).alias("score"),
        )
    shared = spark.sparkContext.broadcast(fit(texts, labels))

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = shared.value
        texts = batch.column(1).to_pylist()
        chances = model.scores([text or "" for text in texts])
        best = chances.argmax(axis=1)
        known = [text is not None for text in texts]
        names = [
            model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known, strict=True)
        ]
        scores = np.where(known, chances.max(axis=1), 0.0)
        return pa.record_batch(
            [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
            ["id", "lang_pred", "score"],
        )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        by_slices(predict, 64), f"id {kind}, lang_pred string, score double"
    ).withColumnRenamed("id", id_column)
