"""Finds and removes benchmark text by word windows looked up in a broadcast hash set."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .textarrays import (
    LOWER,
    PUNCTUATION_AND_SPACES,
    Texts,
    Words,
    find_words,
    lists_of,
    pieces,
    run_hashes,
    span_hashes,
    text_function,
    windows,
)

# Benchmarks with more text are searched for in several passes, one broadcast each.
BROADCAST_CHARS = 20_000_000


def _words(texts: Texts) -> tuple[np.ndarray, Words, np.ndarray]:
    lowered = LOWER[texts.data]
    words = find_words(Texts(texts.first, lowered, texts.offsets), PUNCTUATION_AND_SPACES)
    return lowered, words, span_hashes(lowered, words.starts, words.ends)


def _joined(data: np.ndarray, words: Words, at: int, length: int) -> bytes:
    return b" ".join(data[s:e].tobytes() for s, e in zip(words.starts[at : at + length], words.ends[at : at + length], strict=True))


def index_items(names: list[str], texts: pa.Array, window: int) -> dict[int, tuple[np.ndarray, list]]:
    """For each window length: ascending window hashes, and beside each the window's words and items."""
    found: dict[int, dict[int, tuple[bytes, set]]] = {}
    for piece in pieces(texts):
        data, words, hashes = _words(piece)
        for i, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            length = min(window, int(high - low))
            if length:
                own, at = windows(hashes[low:high], np.array([0, high - low]), length)
                for h, a in zip(own.tolist(), at.tolist(), strict=True):
                    entry = found.setdefault(length, {}).setdefault(h, (_joined(data, words, low + a, length), set()))
                    entry[1].add(names[piece.first + i])
    return {n: (np.array(sorted(own), dtype=np.uint64), [own[h] for h in sorted(own)]) for n, own in found.items()}


def find_hits(texts: Texts, index: dict[int, tuple[np.ndarray, list]]) -> list:
    """Number of words, positions of words inside benchmark windows, and the items, of each text."""
    data, words, hashes = _words(texts)
    hit = np.zeros(len(hashes) + 1, dtype=np.int64)
    items: list[set] = [set() for _ in range(len(texts))]
    for length, (known, entries) in index.items():
        own, at = windows(hashes, words.bounds, length)
        place = np.minimum(np.searchsorted(known, own), len(known) - 1)
        for a, k in zip(at[m := known[place] == own].tolist(), place[m].tolist(), strict=True):
            if _joined(data, words, a, length) == entries[k][0]:
                hit[a] += 1
                hit[a + length] -= 1
                items[np.searchsorted(words.bounds, a, side="right") - 1] |= entries[k][1]
    at = np.flatnonzero(np.cumsum(hit[:-1]) > 0)
    bounds = np.searchsorted(at, words.bounds)
    local = at - np.repeat(words.bounds[:-1], np.diff(bounds))
    return [words.counts, lists_of(local.astype(np.int32), bounds), pa.array([sorted(s) for s in items], pa.list_(pa.string()))]


def _without(texts: list[str | None], hits: list[list[int]]) -> list[str | None]:
    """Each text without its hit words and what stands between neighbouring ones."""
    out = []
    for text, at in zip(texts, hits, strict=True):
        if text and at:
            raw = text.encode()
            _, words, _ = _words(Texts(0, np.frombuffer(raw, np.uint8), np.array([0, len(raw)])))
            at = np.array(at)
            opens = at[np.diff(at, prepend=-2) > 1]
            closes = at[np.diff(at, append=at[-1] + 2) > 1]
            edges = [0, *np.stack([words.starts[opens], words.ends[closes]], axis=1).ravel().tolist(), len(raw)]
            text = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
        out.append(text)
    return out


@F.arrow_udf(StringType())
def without_words(texts: pa.Array, hits: pa.Array) -> pa.Array:
    return pa.array(_without(texts.to_pylist(), hits.to_pylist()), pa.string())


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Mark the words of each text that lie in a word window of a benchmark item.

    Adds ``n_words``, ``hit_words`` (their positions), ``items`` (ids as
    text, ascending) and ``contaminated`` (``min_percent`` of the words or more
    are hit), replacing input columns of these names.  Words are runs of
    letters, digits and non-ASCII characters with A-Z lowered.  An item
    shorter than a window is one window; one without words is ignored, one
    without id counts under the empty id.  A null text has no words.
    """
    added = ("n_words", "hit_words", "items", "contaminated")
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).cast("string").alias("text")
    ).where("text is not null")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BROADCAST_CHARS + 1
    context = docs.sparkSession.sparkContext
    out = docs.select(*[F.col(c) for c in docs.columns if c not in added or c == text_col])
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        index = context.broadcast(index_items(part["item"].to_pylist(), part["text"], window))
        search = text_function(lambda texts, index=index: find_hits(texts, index.value), "n bigint, at array<int>, items array<string>")
        out = out.withColumn(f"block_{block}", search(F.col(text_col).cast("string")))
        if blocks > 1:
            out = out.checkpoint()
            index.unpersist()
    found = [F.col(f"block_{b}") for b in range(blocks)]
    hits = F.array_sort(F.array_distinct(F.concat(*[f["at"] for f in found])))
    return (
        out.withColumn("n_words", found[0]["n"])
        .withColumn("hit_words", hits)
        .withColumn("items", F.array_sort(F.array_distinct(F.concat(*[f["items"] for f in found]))))
        .withColumn("contaminated", (F.size("hit_words") > 0) & (F.size("hit_words") * 100 >= F.col("n_words") * min_percent))
        .drop(*[f"block_{b}" for b in range(blocks)])
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", text_col: str = "text", **options) -> DataFrame:
    """Remove contaminated documents, or cut every hit passage out of the texts (``remove="spans"``)."""
    if remove not in ("documents", "spans"):
        raise ValueError("remove is 'documents' or 'spans'")
    marked = benchmark_overlap(docs, benchmark, text_col=text_col, **options)
    if remove == "documents":
        marked = marked.where(~F.col("contaminated"))
    else:
        marked = marked.withColumn(text_col, without_words(F.col(text_col).cast("string"), "hit_words"))
    return marked.select(*docs.columns)
