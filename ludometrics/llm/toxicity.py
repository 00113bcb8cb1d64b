"""Toxicity scores: a linear classifier on character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textarrays import LOWER, Texts, lists_of, sets_of, text_function

BUCKETS_LOG = 20
SIZES = (4, 5)


def _characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Code points with A-Z lowered, and the bounds of the texts."""
    lowered = LOWER[texts.data]
    points = np.frombuffer(lowered.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    starts = np.concatenate([[0], np.cumsum((lowered & 0xC0) != 0x80)])
    return points, starts[texts.offsets]


def ngram_buckets(points: np.ndarray, size: int) -> np.ndarray:
    """The hash bucket of the n-gram that starts at each character."""
    n = max(len(points) - size + 1, 0)
    total = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + points[i : i + n]
        total ^= total >> np.uint64(29)
    return (total * np.uint64(0xC4CEB9FE1A85EC53) >> np.uint64(64 - BUCKETS_LOG)).astype(np.int32)


def _weighted_ngrams(texts: Texts, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of each text that ``wanted`` marks, and the bounds of the texts."""
    points, bounds = _characters(texts)
    found, owners = [], []
    for size in SIZES:
        buckets = ngram_buckets(points, size)
        at = np.flatnonzero(wanted[buckets])
        owner = np.searchsorted(bounds, at, side="right") - 1
        inside = at + size <= bounds[owner + 1]
        found.append(buckets[at[inside]])
        owners.append(owner[inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return sets_of(np.concatenate(found)[order], np.searchsorted(owner[order], np.arange(len(texts) + 1)))


@dataclass
class ToxicityModel:
    """A weight for each n-gram bucket and the intercept of the logistic score."""

    weights: np.ndarray
    intercept: float


def fit_toxicity(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows_per_label: int = 10_000,
    min_documents: int = 5,
    seed: int = 42,
) -> ToxicityModel:
    """Fit the classifier on rows with a text and a 0/1 label.

    Of each label at most about ``max_rows_per_label`` rows take part, chosen
    by a hash of the text.  The logarithm of how much more often toxic texts
    hold an n-gram scales its feature; n-grams of fewer than
    ``min_documents`` texts, or that tell the labels apart by less than a
    factor of two, are left out.  Rows without a text or with another label
    are ignored.  With one label only, every text scores that label's
    smoothed share.
    """
    text = F.col(text_col).cast("string")
    label = F.col(label_col).cast("int")
    rows = labelled.select(text.alias("text"), label.alias("label")).where("text is not null and label in (0, 1)")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    none = np.zeros(1 << BUCKETS_LOG, dtype=np.float32)
    if len(counts) < 2:
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return ToxicityModel(none, float(np.log(share / (1 - share))))

    place = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000))
    limit = F.when(F.col("label") == 1, max_rows_per_label / counts[1]).otherwise(max_rows_per_label / counts[0])
    every = np.ones(1 << BUCKETS_LOG, dtype=bool)
    ngrams = text_function(lambda texts: [lists_of(*_weighted_ngrams(texts, every))], "ngrams array<int>")
    sample = rows.where(place < limit * 1_000_000).select("label", ngrams("text")["ngrams"].alias("ngrams")).checkpoint()

    seen = sample.select("label", F.explode("ngrams").alias("ngram")).groupBy("ngram")
    seen = seen.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).where(F.col("all") >= min_documents).toArrow()
    toxic, both = seen["toxic"].to_numpy(), seen["all"].to_numpy()
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    ratio = np.log((toxic + 1) / (sizes.get(1, 0) + 2)) - np.log((both - toxic + 1) / (sizes.get(0, 0) + 2))
    telling = np.abs(ratio) >= np.log(2)
    chosen = seen["ngram"].to_numpy()[telling]
    chosen, ratio = chosen[order := np.argsort(chosen)], ratio[telling][order]

    @F.udf(VectorUDT())
    def features(ngrams):
        own = np.array(ngrams, dtype=np.int64)
        at = np.searchsorted(chosen, own)
        at = at[(at < len(chosen)) & (chosen[np.minimum(at, len(chosen) - 1)] == own)] if len(chosen) else at[:0]
        return Vectors.sparse(max(len(chosen), 1), at, ratio[at])

    # Both labels weigh the same in the fit, however rare toxic texts are.
    weight = F.when(F.col("label") == 1, 0.5 / sizes.get(1, 1)).otherwise(0.5 / sizes.get(0, 1)) * sum(sizes.values())
    points = sample.select(F.col("label").cast("double"), weight.alias("weight"), features("ngrams").alias("features"))
    learner = LogisticRegression(regParam=0.002, standardization=False, maxIter=60, weightCol="weight")
    model = learner.fit(points.checkpoint())
    weights = none.copy()
    if len(chosen):
        weights[chosen] = model.coefficients.toArray() * ratio
    return ToxicityModel(weights, float(model.intercept))


def score_texts(texts: Texts, model: ToxicityModel) -> list:
    buckets, bounds = _weighted_ngrams(texts, model.weights != 0)
    sums = np.concatenate([[0.0], np.cumsum(model.weights[buckets], dtype=np.float64)])
    return [1 / (1 + np.exp(-np.clip(sums[bounds[1:]] - sums[bounds[:-1]] + model.intercept, -500, 500)))]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add ``score_col``: from 0 to 1, higher for likelier toxic whole texts.

    An input column of that name is replaced.  A null text scores as an empty
    one, which has no n-grams.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = text_function(lambda texts: score_texts(texts, shared.value), "score double")
    return docs.withColumn(score_col, score(F.col(text_col).cast("string"))["score"])
