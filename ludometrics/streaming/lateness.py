"""How late rows arrive, to size the window in which a stream looks for duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .catalog_stream import utc_day


def late_rows(log: DataFrame) -> DataFrame:
    """Rows, late rows and the longest delay per UTC day of ``ingested_at``.

    A row is late if a batch with a lower ``batch_no`` took up a row that
    landed after it.  The window runs over one row per batch.  Times without
    a time zone are in UTC.
    """
    if dict(log.dtypes)["ingested_at"] == "timestamp_ntz":
        utc = F.concat(F.col("ingested_at").cast("string"), F.lit("Z")).cast("timestamp")
        log = log.withColumn("ingested_at", utc)
    batches = log.groupBy("batch_no").agg(F.max("ingested_at").alias("latest"))
    before = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    batches = batches.select("batch_no", F.max("latest").over(before).alias("reached"))
    delay = F.unix_micros("reached") - F.unix_micros("ingested_at")
    rows = log.join(batches, "batch_no").select(utc_day("ingested_at").alias("day"), F.when(delay > 0, delay).alias("delay"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("delay").alias("late_rows"),
        (F.max("delay") / 1e6).alias("max_delay_seconds"),
    )
