"""Where jobs keep intermediate and output data.

Jobs that write (checkpoints, stream state, published collections) place
their files under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent, as in a local
session, a fresh local folder is taken instead and registered as the
checkpoint directory of the SparkContext.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

_KEY = "spark.checkpoint.dir"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally when unset."""
    root = spark.conf.get(_KEY, None) or spark.sparkContext.getConf().get(_KEY, None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise ValueError(f"set {_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ludometrics-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def frees_shuffles(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have Spark delete the shuffle files of each query that ``work(df, ...)`` runs when that query ends.

    For work in many steps that checkpoints whatever later steps read, so
    that its disk use is that of the largest step and not of all together.
    The session's own setting holds again for the returned frame.
    """

    @wraps(work)
    def run(df: DataFrame, *args, **options) -> DataFrame:
        conf = df.sparkSession.conf
        before = conf.get(_CLEANUP, "false")
        conf.set(_CLEANUP, "true")
        try:
            result = work(df, *args, **options)
        finally:
            conf.set(_CLEANUP, before)
        return result.select("*")

    return run


class StepTables:
    """Tables in the warehouse for the steps of one run, each dropped as soon as no later step reads it.

    Checkpoints last until the driver happens to collect garbage.  At the end
    of a ``with`` block all tables that are left go.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.run = f"ludometrics_{uuid.uuid4().hex}"
        self.names: set[str] = set()

    def __enter__(self) -> StepTables:
        return self

    def __exit__(self, *error) -> None:
        self.drop(*self.names)

    def keep(self, name: str, rows: DataFrame, hashed_by: str | None = None) -> DataFrame:
        """Write ``rows``; with ``hashed_by``, so that joins on that column needn't shuffle them again."""
        empty = rows.where("false").write.format("parquet")
        if hashed_by:
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            rows = rows.repartition(buckets, hashed_by)
            empty = empty.bucketBy(buckets, hashed_by)
        empty.saveAsTable(f"{self.run}_{name}")
        self.names.add(name)
        rows.write.insertInto(f"{self.run}_{name}")
        return self.spark.table(f"{self.run}_{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {self.run}_{name}")
        self.names = self.names.difference(names)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark)
    return join(root, "ludometrics", f"{name}-{uuid.uuid4().hex[:12]}")


def join(base: str, *parts: str) -> str:
    """Join path parts, keeping URI schemes such as hdfs:// or s3a:// intact."""
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` when it is local, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    return path if "://" not in path and os.path.isabs(path) else None


def materialize(df):
    """Write ``df`` to the checkpoint folder and return a frame reading it back.

    Used where several results derive from one expensive intermediate: the
    intermediate is computed once, and lineage is cut so a lost executor
    does not replay the whole upstream plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
