"""Language identification from averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed character trigrams and
4-grams; a linear softmax on that average gives the language. The model is trained
by stochastic gradient descent on a bounded sample of labelled texts, its
probabilities are calibrated by temperature on a part of the sample it did not
see, and a threshold there decides which predictions to reject.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import stored

BUCKETS = 1 << 15
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 512
"""Most labelled texts per language that the model is trained on."""
SLOTS = 64
"""Hash slots that the texts of a language are chosen from in equal parts, so that no task sees all of them."""
EPOCHS = 8
RATE = 0.5
TOLERATED_ERRORS = 0.01
PIECE = 1 << 20

LETTERS = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(1 << 16)], np.uint32)
"""Lower-case code point per code point of the basic plane, a space for whatever is no letter."""


def subwords(text: str) -> np.ndarray:
    """Bucket of every character trigram and 4-gram that starts inside a word or at its edge."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), "<u4")
    points = np.where(points < len(LETTERS), LETTERS[np.minimum(points, len(LETTERS) - 1)], points)
    space = points == 32
    points = points[~(space & np.roll(space, 1))] if len(points) > 1 else points
    if len(points) < 4:
        return np.zeros(0, np.int64)
    mixed = points.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    three = (mixed[:-2] ^ (mixed[1:-1] << np.uint64(7)) ^ (mixed[2:] << np.uint64(13))) * np.uint64(0xFF51AFD7ED558CCD)
    four = (three[:-1] ^ (mixed[3:] << np.uint64(19))) * np.uint64(0xC4CEB9FE1A85EC53)
    middle = (points[1:-1] != 32)
    return np.concatenate([three[middle], four[middle[:-1] & (points[2:-1] != 32)]]).astype(np.uint64).view(np.int64) >> 49 & (BUCKETS - 1)


def histogram(text: str) -> np.ndarray:
    """How often each bucket occurs in a text of any length, taken piece by piece."""
    counts = np.zeros(BUCKETS, np.int64)
    for i in range(0, len(text), PIECE):
        counts += np.bincount(subwords(text[max(i - 3, 0):i + PIECE]), minlength=BUCKETS)
    return counts


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    """Logits that each bucket adds: embeddings times output layer, in one table."""
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, text: str) -> np.ndarray:
        if len(text) <= PIECE:
            found = subwords(text)
            logits = self.weights[found].sum(axis=0) / max(len(found), 1)
        else:
            counts = histogram(text)
            logits = counts @ self.weights / max(counts.sum(), 1)
        return softmax(logits / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    out = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return out / out.sum(axis=-1, keepdims=True)


def sample(docs: DataFrame) -> pd.DataFrame:
    """At most ``SAMPLE_PER_LANGUAGE`` labelled texts per language, chosen by hash, as bucket counts."""
    @F.pandas_udf("struct<bucket: array<int>, times: array<int>>")
    def counts(texts: pd.Series) -> pd.DataFrame:
        found = [histogram(t) for t in texts]
        used = [np.flatnonzero(h) for h in found]
        return pd.DataFrame({"bucket": [u.astype(np.int32) for u in used],
                             "times": [h[u].astype(np.int32) for h, u in zip(found, used)]})

    keyed = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("doc_id", "text").alias("key"))
    slot = F.pmod(F.col("key"), F.lit(SLOTS))
    order = Window.partitionBy("lang", "slot").orderBy("key")
    chosen = stored(keyed.select("lang", "key", slot.alias("slot")).withColumn("rank", F.row_number().over(order))
                    .where(F.col("rank") <= SAMPLE_PER_LANGUAGE // SLOTS)
                    .groupBy("lang", "key").agg(F.min(F.col("rank") * SLOTS + F.col("slot")).alias("place")), "language-sample")
    texts = keyed.join(chosen, ["lang", "key"]).dropDuplicates(["lang", "key"])   # only now do texts leave their tasks
    return texts.select("lang", "place", counts("text").alias("c")).select("lang", "place", "c.*").toPandas()


def train(rows: pd.DataFrame, seed: int = 3) -> Model:
    """Fit embeddings and output layer by gradient descent text by text, then calibrate on every fifth text."""
    languages = sorted(rows["lang"].unique())
    rows = rows[rows["bucket"].str.len() > 0].sort_values(["place", "lang"])
    label = rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    texts = [(np.asarray(b), np.asarray(t, np.float32) / np.sum(t)) for b, t in zip(rows["bucket"], rows["times"])]
    held = rows["place"].to_numpy() % 5 == 0
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, len(languages)), np.float32)
    learned = np.flatnonzero(~held)
    for epoch in range(EPOCHS):
        for i in random.permutation(learned):
            bucket, share = texts[i]
            average = share @ embeddings[bucket]
            error = softmax(average @ output)
            error[label[i]] -= 1
            step = RATE * (1 - epoch / EPOCHS)
            back = output @ error
            output -= step * np.outer(average, error)
            embeddings[bucket] -= step * np.outer(share * len(share), back)   # scaled as if each n-gram were a step
    model = Model(languages, embeddings @ output)
    calibrate(model, [texts[i] for i in np.flatnonzero(held)], label[held])
    return model


def calibrate(model: Model, texts: list, label: np.ndarray) -> None:
    """Set the temperature of least log loss and the lowest threshold with few enough errors above it."""
    if not texts:
        return
    logits = np.array([share @ model.weights[bucket] for bucket, share in texts])
    doubt = 1 / (len(label) + 1)   # one more text, labelled at random: keeps a faultless sample from certainty

    def loss(temperature: float) -> float:
        log = np.log(np.maximum(softmax(logits / temperature), 1e-12))
        return -((1 - doubt) * log[np.arange(len(label)), label].mean() + doubt * log.mean())

    model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    chance = softmax(logits / model.temperature)
    top, wrong = chance.max(axis=1), chance.argmax(axis=1) != label
    order = np.argsort(-top)
    fits = np.flatnonzero(np.cumsum(wrong[order]) <= TOLERATED_ERRORS * np.arange(1, len(order) + 1))
    model.threshold = float(top[order][fits[-1]]) if len(fits) else 1.0


def predict(text: Column, model: Model) -> Column:
    """Struct of ``lang``, ``score`` and ``accepted``; a text without any letter, or null, is ``und`` with score 0.

    ``accepted`` is false where the score is below the calibrated threshold.
    """
    @F.pandas_udf("struct<lang: string, score: double, accepted: boolean>")
    def of(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            if not t or not model.languages or not any(c.isalpha() for c in t):
                out.append(("und", 0.0, False))
                continue
            chance = model.probabilities(t)
            best = int(chance.argmax())
            out.append((model.languages[best], float(chance[best]), bool(chance[best] >= model.threshold)))
        return pd.DataFrame(out, columns=["lang", "score", "accepted"])

    return of(text)


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id`` and the predicted ``lang``, ``score`` and ``accepted`` for every row of ``docs``.

    Learns from ``text`` and ``lang`` of ``labelled``, where nulls are left out;
    reads only ``doc_id`` and ``text`` of ``docs``. Without any labelled text all is ``und``.
    Repeated rows get an answer each.
    """
    rows = sample(labelled)
    model = train(rows) if len(rows) else Model([], np.zeros((BUCKETS, 0), np.float32))
    return docs.select("doc_id", predict(F.col("text"), model).alias("p")).select("doc_id", "p.*")
