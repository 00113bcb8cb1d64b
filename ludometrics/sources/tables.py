"""Readers of the input tables.

Input tables live in one folder as ``<name>.parquet`` (a file or a folder of
parts).  The raw catalog can also come as CSV with a header; either way its
columns are found by header name and kept as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import join

# Text columns of a raw catalog export, in export order.  The id column may
# be exported as ``appid`` or as ``steam_appid``.
RAW_TEXT_COLUMNS = (
    "appid", "name", "release_date", "developer", "publisher", "platforms",
    "required_age", "categories", "genres", "user_tags", "achievements",
    "positive_ratings", "negative_ratings", "average_playtime",
    "median_playtime", "owners", "price",
)
ID_ALIASES = ("appid", "steam_appid")
REQUIRED = ("appid", "name")


def table_path(data_dir: str, name: str) -> str:
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of a data folder."""
    return spread(spark.read.parquet(table_path(data_dir, name)))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    A file with a single large row group, or a handful of unsplittable
    files, is read by a few tasks and would leave the per-row parsing to
    them.  Large inputs come in many splits and pass through unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def normalize_catalog(df: DataFrame) -> DataFrame:
    """Project a raw export onto the raw catalog columns by name.

    Accepts either id header, raises if both are present or a required
    column is missing, fills other absent text columns with null, and keeps
    ``ingested_at`` when the export carries it.
    """
    present = [a for a in ID_ALIASES if a in df.columns]
    if len(present) > 1:
        raise ValueError(f"catalog export has both id columns {present}")
    if present and present[0] != "appid":
        df = df.withColumnRenamed(present[0], "appid")
    missing = [c for c in REQUIRED if c not in df.columns]
    if missing:
        raise ValueError(f"catalog export lacks required columns {missing}")
    cols = [
        (F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string")).alias(c)
        for c in RAW_TEXT_COLUMNS
    ]
    if "ingested_at" in df.columns:
        cols.append(F.col("ingested_at").cast("timestamp").alias("ingested_at"))
    else:
        cols.append(F.lit(None).cast("timestamp").alias("ingested_at"))
    return df.select(*cols)


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a raw catalog export (Parquet, or CSV with a header) by column name."""
    if fmt == "csv":
        df = read_csv(spark, path, **options)
    else:
        df = spark.read.format(fmt).options(**options).load(path)
    return normalize_catalog(spread(df))


def read_game_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``game_catalog`` table of a data folder."""
    return read_catalog(spark, table_path(data_dir, "game_catalog"))


def read_csv(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    """Read CSV with a header (a file or a folder of parts).

    Quotes are escaped by doubling, as the sinks write them.  Without a
    schema every column is read as text; types are assigned by the cleaning
    step rather than inferred from a sample.  A large file is read by many
    tasks; pass ``multiLine=True`` if values hold line breaks, which leaves
    each file to one task.
    """
    opts = {"header": True, "escape": '"', **options}
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_columns(df: DataFrame, required) -> DataFrame:
    """Project columns by header name; a missing column raises.

    A table without any columns (an empty file) gives no rows.
    """
    if not df.columns:
        return df.sparkSession.createDataFrame([], ", ".join(f"`{c}` string" for c in required))
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns {missing}")
    return df.select(*required)
