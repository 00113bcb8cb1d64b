"""Draw the documents that look most like a target collection, by importance weights.

Each run of words is a feature that falls into one of a fixed number of
buckets.  A bucket's gain is the log ratio of its share in the target to its
share in the documents.  A document's weight is the sum of its features'
gains; with Gumbel noise added, the highest scores are a sample without
replacement in proportion to the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import global_row_number
from ..session import checkpoint_root
from .textarrays import LOWER, PUNCTUATION_AND_SPACES, Texts, find_words, pieces, text_function

_ONES = np.uint32(0xFFFFFFFF)
_LONG_WORD = 48  # bytes; the few longer words are taken one at a time


@lru_cache(maxsize=1)
def _crc_table() -> np.ndarray:
    """The 256 steps of the reflected CRC-32 polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & np.uint32(1), (table >> np.uint32(1)) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


def crc32_after(before: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte span of ``data``, continuing the checksum ``before`` of what precedes it."""
    table, lengths = _crc_table(), ends - starts
    order = np.argsort(-lengths, kind="stable")
    state, first = before[order] ^ _ONES, starts[order]
    long = int(np.count_nonzero(lengths > _LONG_WORD))
    ascending = np.sort(lengths)
    for step in range(min(int(ascending[-1]), _LONG_WORD) if len(lengths) else 0):
        active = len(lengths) - int(np.searchsorted(ascending, step, side="right"))
        part = state[long:active]
        state[long:active] = table[(part ^ data[first[long:active] + step]) & np.uint32(255)] ^ (part >> np.uint32(8))
    out = np.empty_like(before)
    out[order] = state ^ _ONES
    for i in order[:long]:
        out[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes(), int(before[i]))
    return out


def feature_buckets(texts: Texts, buckets: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bucket of each run of 1 to ``longest`` words, run length by run length, with the bounds of the texts."""
    data = LOWER[texts.data]
    words = find_words(Texts(texts.first, data, texts.offsets), PUNCTUATION_AND_SPACES)
    at, room = np.arange(len(words.starts)), np.repeat(words.bounds[1:], words.counts)
    crc = crc32_after(np.zeros(len(at), np.uint32), data, words.starts, words.ends)
    yield (crc % np.uint32(buckets)).astype(np.int64), words.bounds
    space, zero = np.full(1, 0x20, np.uint8), np.zeros(len(at), np.int64)
    for length in range(2, longest + 1):
        fits = at + length <= room[at]
        at, crc = at[fits], crc[fits]
        crc = crc32_after(crc, space, zero[: len(at)], zero[: len(at)] + 1)
        crc = crc32_after(crc, data, words.starts[at + length - 1], words.ends[at + length - 1])
        yield (crc % np.uint32(buckets)).astype(np.int64), np.searchsorted(at, words.bounds)


def feature_counts(docs: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; one row per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for texts in pieces(batch.column(0)):
                for found, _ in feature_buckets(texts, buckets, longest):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "uses"])

    parts = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket bigint, uses bigint")
    counts = np.zeros(buckets, dtype=np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("uses").alias("uses")).collect():
        counts[row.bucket] = row.uses
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the documents."""
    n, of_all, of_target = len(documents), int(documents.sum()), int(target.sum())
    ratios = (
        (float(t + 1) * float(of_all + n)) / (float(s + 1) * float(of_target + n))
        for s, t in zip(documents.tolist(), target.tolist(), strict=True)
    )
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def _noise(id_col: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id; a missing id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(uniform)))


@dataclass
class Resampler:
    """A fitted draw: bucket gains and the last place of the order (score descending, id ascending)."""

    gains: np.ndarray
    longest: int
    min_words: int
    seed: int
    last_score: int | None = None
    last_id: object = None

    def scores(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``doc_id, n_words, n_features, weight, score`` of every row."""
        scored = self._measure(F.col(text_col))
        return docs.select(F.col(id_col).alias("doc_id"), scored.alias("s")).select(
            "doc_id", "s.*", (F.col("s.weight") + _noise(F.col("doc_id"), self.seed)).alias("score")
        )

    def is_drawn(self, n_words: Column, score: Column, doc_id: Column) -> Column:
        """Whether a scored row stands at or before the last place of the draw."""
        if self.last_score is None:
            return F.lit(False)
        tied = F.lit(True) if self.last_id is None else F.coalesce(doc_id <= F.lit(self.last_id), F.lit(False))
        return (n_words >= self.min_words) & ((score > self.last_score) | ((score == self.last_score) & tied))

    def drawn_documents(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """The drawn rows of ``docs`` with their own columns, found in one pass without a join."""
        row = docs.select(F.struct("*").alias("row"), self._measure(F.col(text_col)).alias("s"))
        doc_id = F.col("row")[id_col]
        score = F.col("s.weight") + _noise(doc_id, self.seed)
        return row.where(self.is_drawn(F.col("s.n_words"), score, doc_id)).select("row.*")

    def _measure(self, text: Column) -> Column:
        gains, longest = self.gains, self.longest

        def kernel(texts: Texts) -> list[np.ndarray]:
            weight = np.zeros(len(texts), np.int64)
            features, words = weight.copy(), None
            for found, bounds in feature_buckets(texts, len(gains), longest):
                words = np.diff(bounds) if words is None else words
                features += np.diff(bounds)
                sums = np.concatenate([[0], np.cumsum(gains[found])])
                weight += sums[bounds[1:]] - sums[bounds[:-1]]
            return [words, features, weight]

        return text_function(kernel, "n_words bigint, n_features bigint, weight bigint")(text.cast("string"))


def _last_place(scored: DataFrame, percent: int, accuracy: int) -> tuple[int, object] | None:
    """Score and id of the row at place ``percent`` of all, found by sorting only a bracket around it.

    A quantile sketch proposes the bracket.  Exact counts of the rows above
    and inside tell whether it holds the place; if not, it is widened.
    """
    rows = scored.count()
    place = percent * rows // 100
    if place < 1:
        return None
    width = 2 / accuracy
    while True:
        middle = 1 - place / rows
        ends = [max(middle - width, 0.0), min(middle + width, 1.0)]
        low, high = scored.agg(F.percentile_approx("score", ends, accuracy)).first()[0]
        if width >= 1:
            low, high = scored.agg(F.min("score"), F.max("score")).first()
        above, to_low = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < place <= to_low:
            break
        width *= 8
    bracket = scored.where(F.col("score").between(low, high)).select("score", "doc_id")
    ordered = global_row_number(bracket, [F.desc("score"), F.asc_nulls_last("doc_id")])
    last = ordered.where(F.col("row_number") == place - above).first()
    return last.score, last.doc_id


def fit_resampler(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    accuracy: int = 1_000,
) -> tuple[Resampler, DataFrame]:
    """Learn gains and the last place of the draw; returns both with the scores of all rows.

    Features are runs of 1 to ``longest`` words, lower-cased in ASCII.  Of
    the rows with at least ``min_words`` words, ``percent`` in a hundred are
    drawn, highest scores first, ties to the smaller id.

    Null, empty and wordless texts have weight 0 and are never drawn unless
    ``min_words`` is 0.  Rows without an id come last among equal scores.
    Rows that repeat an id and a text have one score and are drawn together.
    Without documents or without a target text the draw is defined by the
    noise alone or empty.  Only the two columns named are read.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(
        feature_counts(docs, text_col, buckets, longest), feature_counts(target, target_text_col, buckets, longest)
    )
    model = Resampler(gains, longest, min_words, seed)
    scored = model.scores(docs, id_col, text_col).checkpoint()
    last = _last_place(scored.where(F.col("n_words") >= min_words), percent, accuracy)
    if last:
        model.last_score, model.last_id = last
    return model, scored


def ranked_draw(model: Resampler, scored: DataFrame) -> DataFrame:
    """``scored`` with the ``rank`` of each drawn row, null for the others."""
    drawn = model.is_drawn(F.col("n_words"), F.col("score"), F.col("doc_id"))
    ranked = global_row_number(scored.where(drawn), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("bigint")))
