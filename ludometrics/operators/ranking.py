"""Ordering helpers: top-k and a distributed global row number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def top_k(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a distributed top-k)."""
    return df.orderBy(*order).limit(k)


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them into one task.

    A range-partitioned sort puts consecutive ranks in each partition; the
    position inside a partition comes from monotonically_increasing_id (its
    low 33 bits count rows per partition) and each partition's offset is the
    running total of the per-partition row counts, a table with one row per
    partition.  The sorted rows are checkpointed so that both passes see the
    same partitioning.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("bigint"))
        .drop("_pid", "_pos", "_off")
    )


def running_total_before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows strictly before each row in ``order``.

    ``order`` must be unique per row.  Rows are range-partitioned by
    ``order``; each partition's running total comes from a window over that
    partition alone, and partitions are shifted by the totals of the
    partitions before them (a table with one row per partition), so no step
    gathers all rows into one task.  Sums stay exact for integer values.
    """
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(F.col(order))
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    totals = ranged.groupBy("_pid").agg(F.sum(value).alias("_total"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )
