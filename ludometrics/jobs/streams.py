"""Streaming jobs: the catalog cleaned and reported incrementally as files land."""

from __future__ import annotations

from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_root, join
from ..sources.tables import read_table, table_path
from ..streaming.catalog_stream import CatalogStream
from ..streaming.lateness import late_rows


def _run(spark: SparkSession, data_dir: str, job: str) -> CatalogStream:
    """Take up what has landed since the job's last run on this folder; a run after a stop resumes."""
    source = table_path(data_dir, "game_catalog")
    state = join(checkpoint_root(spark), "ludometrics", "streams", f"{job}-{sha1(source.encode()).hexdigest()[:16]}")
    stream = CatalogStream(spark, source, state)
    stream.run_until_caught_up()
    return stream


def clean_catalog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog built incrementally; equals the batch cleaning."""
    return _run(spark, data_dir, "clean-catalog").clean_table()


def genre_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "genre-report").genre_report()


def price_tier_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "tier-report").tier_report()


def correlation_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "correlation-report").correlation_report()


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest day, the rows that landed before rows that earlier batches took up."""
    return late_rows(read_table(spark, data_dir, "ingest_log"))


# Equivalent SQL (DuckDB dialect) stating what the job above returns.
LATE_ROWS_REPORT_SQL = """
WITH batches AS (SELECT batch_no, max(ingested_at) AS latest FROM ingest_log GROUP BY batch_no),
d AS (
  SELECT epoch_us(l.ingested_at) AS landed,
         (SELECT max(epoch_us(b.latest)) FROM batches b WHERE b.batch_no < l.batch_no) AS reached
  FROM ingest_log l
)
SELECT DATE '1970-01-01' + CAST(landed // 86400000000 AS INTEGER) AS day, count(*) AS row_count,
       count(*) FILTER (landed < reached) AS late_rows,
       max(reached - landed) FILTER (landed < reached) / 1e6 AS max_delay_seconds
FROM d GROUP BY day"""
