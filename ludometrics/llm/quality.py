"""Quality rules for documents, and removal of lines that many documents of a host share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .textarrays import LOWER, Texts, byte_set, find_words, lists_of, mix, run_hashes, span_hashes, text_function, windows

NEW_LINE = byte_set((10, 10))
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeated(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once with their owner, and which of these aren't the first."""
    keys = mix(values + mix(owners.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    any_ = later.copy()
    any_[order[:-1]] |= same
    return any_, later


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _line_keys(texts: Texts) -> tuple:
    """Lines with a word: their spans, words, bounds per text, and a hash of the lower-cased words."""
    lowered = LOWER[texts.data]
    words = find_words(Texts(texts.first, lowered, texts.offsets))
    lines = find_words(texts, NEW_LINE)
    first = np.searchsorted(words.starts, lines.starts)
    last = np.searchsorted(words.starts, lines.ends)
    full = last > first
    keys = run_hashes(span_hashes(lowered, words.starts, words.ends), first[full], last[full])
    bounds = np.concatenate([[0], np.cumsum(full)])[lines.bounds]
    return lines.starts[full], lines.ends[full], (last - first)[full], bounds, keys


def describe_texts(texts: Texts, repeat_window: int) -> list:
    """Counts of each text, a key of the text, and the keys and word counts of its distinct lines."""
    words = find_words(texts)
    hashes = span_hashes(texts.data, words.starts, words.ends)
    inside = np.zeros(len(texts.data) + 1, dtype=np.int64)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    characters = (np.cumsum(inside[:-1]) > 0) & ((texts.data & 0xC0) != 0x80)

    starts, ends, sizes, bounds, keys = _line_keys(texts)
    owners = np.repeat(np.arange(len(texts)), np.diff(bounds))
    _, later_lines = _repeated(span_hashes(texts.data, starts, ends), owners)

    groups, at = windows(hashes, words.bounds, repeat_window)
    twice, _ = _repeated(groups, np.searchsorted(words.bounds, at, side="right") - 1)
    cover = np.zeros(len(hashes) + 1, dtype=np.int64)
    cover[at[twice]] += 1
    cover[at[twice] + repeat_window] -= 1
    _, later_keys = _repeated(keys, owners)
    kept = np.concatenate([[0], np.cumsum(~later_keys)])[bounds]
    return [
        words.counts,
        _per_text(characters, texts.offsets),
        _per_text(SYMBOLS[texts.data], texts.offsets),
        _per_text(later_lines, bounds),
        _per_text(np.cumsum(cover[:-1]) > 0, words.bounds),
        span_hashes(texts.data, texts.offsets[:-1], texts.offsets[1:]).view(np.int64),
        lists_of(keys[~later_keys], kept),
        lists_of(_line_words(keys, owners, sizes, later_keys), kept),
    ]


def _line_words(keys: np.ndarray, owners: np.ndarray, sizes: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Words in all occurrences of each distinct line of a text."""
    _, place = np.unique(mix(keys + mix(owners.astype(np.uint64))), return_inverse=True)
    total = np.bincount(place, weights=sizes) if len(place) else np.zeros(0)
    return total[place[~later]].astype(np.int64)


@F.arrow_udf(StringType())
def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines whose keys are listed."""
    out = []
    for text, keys in zip(texts.to_pylist(), dropped.to_pylist(), strict=True):
        if text and keys:
            raw = np.frombuffer(text.encode(), np.uint8)
            starts, ends, _, _, own = _line_keys(Texts(0, raw, np.array([0, len(raw)])))
            keep, at = [], 0
            for start, end in zip(*(x[np.isin(own.view(np.int64), keys)].tolist() for x in (starts, ends)), strict=True):
                keep.append(raw[at:start].tobytes())
                at = min(end + 1, len(raw))
            text = b"".join([*keep, raw[at:].tobytes()]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def quality_rules(
    docs: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = 50,
    repeat_window: int = 3,
    max_repeat_percent: int = 50,
    max_line_documents: int = 20,
    max_line_percent: float = 1.0,
    min_kept_percent: int = 50,
) -> DataFrame:
    """Judge each document, after lines that too many documents of its host share are taken out.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``removed_words``, ``common_lines``
    (keys of the lines to remove, for ``without_lines``) and ``kept``,
    replacing input columns of these names.

    A line is compared by its lower-cased words.  It is common if more than
    ``max_line_documents`` different texts of the host, and more than
    ``max_line_percent`` of them, hold it; copies of a text count once.  A
    document fails if it is short or repetitive itself, or if less than
    ``min_kept_percent`` of its words remain.  A null text has no words and
    fails; documents without a host form a host of their own.
    """
    fields = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "text_key bigint, line_keys array<bigint>, line_words array<bigint>"
    )
    describe = text_function(lambda texts: describe_texts(texts, repeat_window), fields)
    facts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    added = (*facts, "base_failed", "removed_words", "common_lines", "kept")
    text = F.col(text_col).cast("string")
    host = F.xxhash64(host_col)

    seen = docs.select(host.alias("host"), describe(text).alias("t")).select("host", "t.*")
    texts = seen.groupBy("host", "text_key").agg(
        *[F.first(c).alias(c) for c in facts], F.first("line_keys").alias("line_keys"), F.first("line_words").alias("line_words")
    )
    texts = texts.checkpoint()
    hosts = texts.groupBy("host").agg(F.count("*").alias("texts"))
    lines = texts.select("host", "text_key", F.explode(F.arrays_zip("line_keys", "line_words")).alias("line"))
    lines = lines.select("host", "text_key", "line.*")
    counts = lines.groupBy("host", "line_keys").agg(F.count("*").alias("holders")).where(F.col("holders") > max_line_documents)
    common = counts.join(hosts, "host").where(F.col("holders") * 100 > F.col("texts") * max_line_percent)
    removed = lines.join(common.select("host", "line_keys"), ["host", "line_keys"]).groupBy("host", "text_key")
    removed = removed.agg(F.sum("line_words").alias("removed_words"), F.collect_list("line_keys").alias("common_lines"))

    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    left = (F.col("n_words") - F.col("removed_words")) * 100 >= F.col("n_words") * min_kept_percent
    verdicts = (
        texts.drop("line_keys", "line_words")
        .join(removed, ["host", "text_key"], "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
        .withColumn("common_lines", F.coalesce("common_lines", F.array().cast("array<bigint>")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & left)
    )
    key = text_function(lambda t: [span_hashes(t.data, t.offsets[:-1], t.offsets[1:]).view(np.int64)], "text_key bigint")
    columns = [F.col(f"d.{c}") for c in docs.columns if c not in added or c in (text_col, host_col)]
    keyed = docs.withColumns({"quality_host": host, "quality_text": key(text)["text_key"]}).alias("d")
    same = (F.col("d.quality_host") == F.col("v.host")) & (F.col("d.quality_text") == F.col("v.text_key"))
    return keyed.join(verdicts.alias("v"), same).select(*columns, *[F.col(f"v.{c}") for c in added])
