"""Report text parsing, quarantine, rendering and round trips."""

import math

from pyspark.sql import functions as F
from ludometrics.sources.sinks import read_text_lines


def lines_df(spark, folder, lines):
    rows = [(f"run/{folder}/part-00000", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_line_numbers_across_splits(spark, scratch):
    # A made-up text file large enough to be read as several splits.
    path = scratch + "/big.txt"
    with open(path, "w") as fh:
        for i in range(200_000):
            fh.write(f"line {i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        lines = read_text_lines(spark, path)
        assert lines.rdd.getNumPartitions() > 1
        bad = lines.filter(F.col("line") != F.concat(F.lit("line "), (F.col("line_no") - 1).cast("string")))
        assert bad.count() == 0 and lines.count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
