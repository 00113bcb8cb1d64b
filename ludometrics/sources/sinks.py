"""Sinks: tables, text folders and JSON documents.

Each output goes to a folder that does not exist yet.  An existing one
raises an error, so that no earlier result or foreign file is ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Write a table to the new folder ``path``.

    CSV is compressed.  One task reads a compressed file, so no file gets more
    than a million rows.
    """
    w = df.write.format(fmt)
    if fmt == "csv":
        w = w.option("header", True).option("escape", '"').option("compression", "gzip").option("maxRecordsPerFile", 1_000_000)
        w = w.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_text(lines: DataFrame, path: str, col: str = "line") -> None:
    """Write one text line per row (a folder of part files)."""
    lines.select(F.col(col).cast("string").alias("value")).write.text(path)


def write_json_documents(docs: DataFrame, path: str, col: str = "json", by: str | None = None) -> None:
    """Write one JSON object per line from a column of JSON text.

    With ``by``, the documents of each value of that column lie in a folder
    of their own, named for it.
    """
    if by is None:
        write_text(docs, path, col)
    else:
        lines = docs.select(by, F.col(col).cast("string").alias("value"))
        lines.hint("rebalance", by).write.partitionBy(by).text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their file path and 1-based line number.

    A large file is read as several splits by several tasks, so numbering
    does not sort a whole file in one task: each line's position inside its
    split comes from monotonically_increasing_id (rows of one split are
    consecutive within a task), and each split's offset is the running
    count of the earlier splits of the same file, taken from a table with
    one row per split.
    """
    from pyspark.sql import Window

    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file", "_block").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return raw.join(offsets, ["file", "_block"]).select(
        "file",
        (F.col("_seq") - F.col("_first") + F.col("_offset") + 1).cast("bigint").alias("line_no"),
        "line",
    )
