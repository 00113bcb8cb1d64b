"""Outputs that a later run replaces, without removing anything.

Every run writes a folder of its own.  Once it is complete, a small table
names it as the current one, so readers see the last finished run whole and
never one that was stopped half-way.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, join
from .sinks import write_table


def _root(spark: SparkSession, name: str) -> str:
    return join(checkpoint_root(spark), "ludometrics", "outputs", name)


def _last_commit(spark: SparkSession, name: str) -> tuple[int, str | None]:
    commits = spark.read.schema("number bigint, run string")
    try:
        last = commits.parquet(join(_root(spark, name), "commits")).orderBy(F.desc("number"), F.desc("run")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last.number, last.run) if last else (0, None)


@contextmanager
def new_version(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for the output ``name``, which becomes current when the block ends without an error."""
    run = uuid.uuid4().hex
    yield join(_root(spark, name), run)
    number = _last_commit(spark, name)[0] + 1
    commit = spark.range(1, numPartitions=1).select(F.lit(number).cast("bigint").alias("number"), F.lit(run).alias("run"))
    commit.write.mode("append").parquet(join(_root(spark, name), "commits"))


def current_version(spark: SparkSession, name: str) -> str | None:
    """The folder of the last finished run of the output ``name``, or None before the first."""
    run = _last_commit(spark, name)[1]
    return run and join(_root(spark, name), run)


def replaced(df: DataFrame, name: str) -> DataFrame:
    """Write a table as the new version of the output ``name`` and read it back."""
    with new_version(df.sparkSession, name) as folder:
        write_table(df, folder)
    return df.sparkSession.read.parquet(folder)
