"""Mixing sources to target weights by hash-random order and distributed prefix sums."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .textarrays import Texts, find_words, text_function, when_small

KEY_RANGES_LOG = 12  # each source's keys are summed in 4,096 equal ranges


def word_counts(texts: Texts) -> list:
    return [find_words(texts).counts]


@F.arrow_udf(StringType())
def leading_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    """Each text up to the end of its ``count``-th word; null stays null."""
    out = []
    for text, count in zip(texts.to_pylist(), counts.to_pylist(), strict=True):
        if text is not None:
            raw = np.frombuffer(text.encode(), np.uint8)
            ends = find_words(Texts(0, raw, np.array([0, len(raw)]))).ends
            text = raw[: ends[count - 1]].tobytes().decode()
        out.append(text)
    return pa.array(out, pa.string())


def source_targets(sizes: DataFrame, share: float, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Share ``share`` times all words among sources by weight.

    ``sizes`` has one row per source.  A target stops at ``max_epochs`` times
    its source's size.  Sources are taken by size per weight; what is left
    after the full ones, per weight still open, is the common level, and it
    peaks at the last source that fills up.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    full = F.col("source_size") * max_epochs
    by_need = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(full).over(before), F.lit(0))
    level = left / F.sum("weight").over(after)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("target", F.least(full.cast("double"), F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    share: float = 1.5,
    weights: tuple[float, ...] = (3, 1, 2),
    max_epochs: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 42,
) -> DataFrame:
    """Choose how many words of each document a mixture takes.

    Adds ``size`` (words), ``source_size``, ``target`` (words wanted from the
    source) and ``taken`` to ``docs``; an input column of the same name is
    replaced.  Sources in code point order, null last, take the weights in
    turn.  Each source is read in the order of a hash of id and text, whole
    epochs first, then up to the exact word at which its budget ends.

    Documents that are equal in id and text stand at one place of the order
    and share alike what the budget still has there, rounded down.  A null
    text has no words.
    """
    added = ("size", "source_size", "target", "taken")
    docs = docs.select(*[F.col(c) for c in docs.columns if c not in added or c in (id_col, text_col, source_col)])
    count = text_function(word_counts, "n bigint")
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    narrow = docs.select(F.col(source_col).alias("source"), key.alias("key"), count(F.col(text_col).cast("string")).alias("c"))
    narrow = narrow.select("source", "key", F.col("c.n").alias("size"), F.shiftright("key", 64 - KEY_RANGES_LOG).alias("range"))
    narrow = narrow.checkpoint()

    ranges = narrow.groupBy("source", "range").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), share, weights, max_epochs)
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    targets = targets.checkpoint()

    def reached(rows: DataFrame, position: str) -> DataFrame:
        """Of each source, the row in which the running sum of words passes ``rest``."""
        before = Window.partitionBy("source").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("rest", F.col("rest") - F.coalesce(F.sum("words").over(before), F.lit(0)))
        return rows.where((F.col("rest") >= 0) & (F.col("rest") < F.col("words")))

    rest = when_small(targets.select(F.col("source").alias("s"), "rest"))
    cut_range = reached(ranges.join(rest, F.col("source").eqNullSafe(F.col("s"))), "range").select("s", "range", "rest")
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("n.range") == F.col("r.range"))
    inside = narrow.alias("n").join(when_small(cut_range).alias("r"), same)
    inside = inside.groupBy("source", "key").agg(F.sum("size").alias("words"), F.count("*").alias("ties"), F.first("rest").alias("rest"))
    cuts = reached(inside, "key").select(F.col("source").alias("s"), F.col("key").alias("cut"), "ties", F.col("rest").alias("piece"))
    plan = targets.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("plan_source"), "source_size", "target", "epochs", "cut", F.floor(F.col("piece") / F.col("ties")).alias("piece")
    )

    plan = when_small(plan.checkpoint())
    columns = [F.col(f"d.{c}") for c in docs.columns if c not in added]
    sized = docs.select("*", key.alias("mix_key"), count(F.col(text_col).cast("string")).alias("mix_words")).alias("d")
    size = F.col("d.mix_words.n")
    more = (
        F.when(F.col("d.mix_key") < F.col("p.cut"), size)
        .when(F.col("d.mix_key") == F.col("p.cut"), F.least(size, F.col("p.piece")))
        .otherwise(0)
    )
    return sized.join(plan.alias("p"), F.col(f"d.{source_col}").eqNullSafe(F.col("p.plan_source")), "left").select(
        *columns,
        size.alias("size"),
        F.col("p.source_size"),
        F.col("p.target"),
        (F.col("p.epochs") * size + more).cast("bigint").alias("taken"),
    )


def mixed_texts(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mixture itself: a row for each time a document is taken.

    Keeps the columns of ``docs``.  Where a budget ends inside a document,
    the text ends with the last word taken.
    """
    mixed = mix_sources(docs, text_col=text_col, **options).where("taken > 0")
    mixed = mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))))
    words = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    cut = leading_words(F.when(words < F.col("size"), F.col(text_col).cast("string")), words)
    return mixed.withColumn(text_col, F.coalesce(cut, F.col(text_col))).select(*docs.columns)
