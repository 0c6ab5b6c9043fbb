"""Toxic passages by maximum-scoring segments of word log-odds.

Words get the log-odds of toxic against clean texts under a Dirichlet prior,
lowered by their uncertainty; all other words cost a little. A linear scan finds
every maximal segment of positive score. Extreme-value statistics turn a segment's
score into the number of such segments that chance would put into a clean text
of that length, and a logistic curve over the sum of this evidence gives the probability of
the toxic label. How uncertain a word may be, and that curve, are found by cross-validation: from
the evidence in texts whose own words were not learned.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import stored

LABELLED = 20_000
"""Most labelled documents, chosen by hash, that the model is fitted on."""
PRIOR = 0.5
DEVIATIONS = (1.5, 2.0, 2.5, 3.0, 3.5)
"""By how many standard errors a word's log-odds may be lowered; cross-validation chooses."""
FOLDS = 3
WORD_COST = 0.05
NO_EVIDENCE = 1e-4

WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class Model:
    scores: dict[str, float]
    decay: float = 1.0
    """The rate at which higher segment scores get rarer in clean texts."""
    intercept: float = 0.0
    slope: float = 1.0


def segments(places: list[int], scores: list[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) of a text in linear time.

    ``places`` and ``scores`` list its scoring words; each word between costs
    ``cost``. A stack holds the candidates with the running sums before and after
    each; a new word joins those that it makes larger. Each candidate remembers the last one
    before it that began at a lower sum, as no search needs to look at those between.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places, scores):
        total -= cost * (place - last - 1)
        first, before, total, last = place, total, total + score, place
        lower = len(found) - 1
        while lower >= 0 and found[lower][2] >= before:
            lower = found[lower][4]
        while lower >= 0 and found[lower][3] < total:
            first, _, before, _, below = found[lower]
            del found[lower:]
            lower = below
        found.append((first, place, before, total, lower))
    return [(a, b, right - left) for a, b, left, right, _ in found]


def passages(text: str | None, model: Model) -> list[tuple[int, int, float]]:
    """Passages (first word, last word, evidence) of a text. Evidence above ln 2 is more than chance would bring."""
    words = WORDS.findall((text or "").lower())
    places = [i for i, w in enumerate(words) if w in model.scores]
    if not places:
        return []
    found = segments(places, [model.scores[words[i]] for i in places], WORD_COST)
    chance = math.log(len(words))
    return [(a, b, float(np.logaddexp(0, model.decay * s - chance))) for a, b, s in found]


def word_counts(texts: DataFrame) -> DataFrame:
    """In how many toxic and clean texts of each fold each word occurs (columns ``text``, ``toxic``, ``fold``)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (toxic, fold), some in batch.groupby(["toxic", "fold"]):
                words = Counter(w for t in some["text"] for w in set(WORDS.findall(t.lower())))
                if words:
                    yield pd.DataFrame({"word": [*words], "toxic": toxic, "fold": fold, "n": [*words.values()]})

    n = lambda toxic: F.sum(F.when(F.col("toxic") == toxic, F.col("n")).otherwise(0))
    return texts.mapInPandas(count, "word string, toxic int, fold int, n long").groupBy("word", "fold").agg(n(1).alias("toxic"), n(0).alias("clean"))


def learn_words(counts: DataFrame) -> dict[float, Model]:
    """For each of ``DEVIATIONS``, the words that are surely more frequent in toxic texts, and how fast chance scores decay."""
    words = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    n_toxic, n_clean, vocabulary = (float(x or 0) for x in words.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first())
    odds = lambda c, n: F.log((F.col(c) + PRIOR) / (n + PRIOR * (vocabulary + 1) - F.col(c) + PRIOR))
    doubt = F.sqrt(1 / (F.col("toxic") + PRIOR) + 1 / (F.col("clean") + PRIOR))
    terms = (words.select("word", "clean", (odds("toxic", n_toxic) - odds("clean", n_clean)).alias("odds"), doubt.alias("doubt"))
             .where(F.col("odds") > min(DEVIATIONS) * F.col("doubt")).toPandas().sort_values("word"))
    models = {}
    for deviations in DEVIATIONS:
        sure = terms.assign(score=terms["odds"] - deviations * terms["doubt"]).query("score > 0")
        scores = sure["score"].to_numpy(float)
        share = (sure["clean"].to_numpy(float) + PRIOR) / max(n_clean + PRIOR * (vocabulary + 1), 1)
        low, high = 0.0, 50.0
        for _ in range(60):   # the positive root of sum(share * exp(decay * score)) = 1
            decay = (low + high) / 2
            drift = share @ np.exp(np.minimum(decay * scores, 700)) + (1 - share.sum()) * math.exp(-decay * WORD_COST)
            low, high = (decay, high) if drift < 1 else (low, decay)
        models[deviations] = Model(dict(zip(sure["word"], scores)), low)
    return models


def evidence(model: Model):
    @F.pandas_udf("array<struct<first: int, last: int, evidence: double>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("first", "last", "evidence"), p)) for p in passages(t, model)] for t in texts])

    return of


def total(found) -> F.Column:
    return F.aggregate(found, F.lit(0.0), lambda acc, p: acc + p["evidence"])


def log_evidence(found: float) -> float:
    return math.log(found + NO_EVIDENCE)


def cross_evidence(texts: DataFrame, models: list[dict[float, Model]]) -> pd.DataFrame:
    """How many toxic and clean texts have which evidence (``x``, in half log units) per deviation, by the model that left out their fold."""
    @F.pandas_udf("array<double>")
    def of(some: pd.Series, fold: pd.Series) -> pd.Series:
        return pd.Series([[round(2 * log_evidence(sum(p[2] for p in passages(t, m)))) / 2 for m in models[f].values()] for t, f in zip(some, fold)])

    return (texts.select("toxic", F.posexplode(of("text", "fold")).alias("choice", "x")).groupBy("choice", "x", "toxic").count().toPandas())


def calibrated(table: pd.DataFrame) -> tuple[float, float, float]:
    """Intercept and slope of the logistic curve from evidence to label, by Newton's method, and its log loss."""
    if table["toxic"].nunique() < 2:
        return (5.0 if table["toxic"].max() == 1 else -5.0), 0.0, 0.0
    x = np.stack([np.ones(len(table)), table["x"]], axis=1)
    y, n, w = table["toxic"].to_numpy(float), table["count"].to_numpy(float), np.zeros(2)
    chance = lambda: 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    pull = np.array([0.01, 0.1])   # a weak pull to zero keeps separable classes finite
    for _ in range(50):
        p = chance()
        w = w - np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (n * (p - y)) + pull * w)
    return float(w[0]), float(w[1]), float(-(n * np.log(np.where(y == 1, chance(), 1 - chance()))).sum())


def fit(texts: DataFrame) -> Model:
    """The words of all labelled texts, with the deviations and the curve that suit texts left out of learning best."""
    texts = stored(texts.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")), "toxicity-texts")
    counts = stored(word_counts(texts), "toxicity-words")
    table = cross_evidence(texts, [learn_words(counts.where(F.col("fold") != fold)) for fold in range(FOLDS)])
    curves = {d: calibrated(table[table["choice"] == i]) for i, d in enumerate(DEVIATIONS)}
    best = min(DEVIATIONS, key=lambda d: curves[d][2])
    model = learn_words(counts)[best]
    model.intercept, model.slope, _ = curves[best]
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` (0 or 1) of up to ``LABELLED`` labelled documents; labelled both ways counts as toxic.

    Equal texts count once, or the words of a text copied often would look typical of its label.
    """
    chosen = (labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").distinct()


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (probability of the toxic label) and toxic ``passages`` for every row of ``docs``.

    Learns from the documents that ``labels`` names, of which pass only those to
    learn from. Null and empty texts have no evidence. Without labels of
    both kinds all scores are equal. Repeated rows get a score each.
    """
    model = fit(labelled_texts(docs, labels))
    value = 1 / (1 + F.exp(-(F.lit(model.intercept) + model.slope * F.log(total("passages") + NO_EVIDENCE))))
    return docs.select("doc_id", evidence(model)("text").alias("passages")).select("doc_id", value.alias("score"), "passages")
