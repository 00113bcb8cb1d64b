"""Incremental catalog cleaning and report maintenance with Structured Streaming.

Raw export files are read as a file stream in landing order.  Each
micro-batch is handled by ``foreachBatch`` in four steps:

1. Group the batch's raw rows into distinct rows with their copy count and a
   SHA-256 fingerprint of all raw values (field names included, so null and
   empty text differ).
2. Look the fingerprints up in the ``seen`` table written by earlier
   batches, reading only the ingest days present in the batch (partition
   pruning).  The table of accepted fingerprints is the deduplication state:
   it lives in the shared folder, so it survives restarts and executor loss
   and does not grow executor memory.  Late rows are never dropped.
3. Write accepted rows (``clean``), the drop counts of this batch
   (``rejected``) and the new fingerprints (``seen``).
4. Write per-batch partial aggregates of the three reports (sums and
   counts per tier and genre, co-moments for the correlations).

Every attempt at a batch writes to new folders, ``batch=<id>/run=<name>``, and
is entered in the ``committed`` table when all its outputs are complete.
Readers take only committed runs, and a batch that has one is not done again.
So what a stopped attempt left behind is neither read nor removed, and a
replayed batch is neither lost nor counted twice.
Report means are formed from the merged partials only when read, and
rounded only at output.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_
from urllib.parse import unquote, urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.numeric import is_finite, mean_parts, merged_mean, merged_parts, round_fixed
from ..operators import cleaning, features as feat, reports as rp
from ..session import join
from ..sources.sinks import write_table
from ..sources.tables import RAW_TEXT_COLUMNS, normalize_catalog

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS] + [T.StructField("ingested_at", T.TimestampType())]
)


def _read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, or no rows if nothing was written to ``path`` yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and unquote(files[0]).endswith(urlparse(path).path)


def read_catalog_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                        schema: T.StructType | None = None) -> DataFrame:
    """Raw catalog rows as a stream of landing files (a folder, or one file).

    The schema is taken from the files present when none is given.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not _is_single_file(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or "/")


def utc_day(col: str) -> "F.Column":
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / 86_400_000_000).cast("int"))


class CatalogStream:
    """Incremental cleaning of a landing catalog with maintained report partials."""

    def __init__(self, spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.out_dir = out_dir
        self.files_per_trigger = files_per_trigger

    def path(self, name: str) -> str:
        return join(self.out_dir, name)

    # -- batch processing -------------------------------------------------

    def _committed(self) -> DataFrame:
        """The run that counts for each finished batch: one row per batch."""
        return _read_if_there(self.spark, self.path("committed"), "batch long, run string")

    def _earlier(self, name: str, batch_id: int, schema: str) -> DataFrame:
        rows = _read_if_there(self.spark, self.path(name), schema + ", batch long, run string")
        runs = self._committed().filter(F.col("batch") < batch_id)
        return rows.join(F.broadcast(runs), ["batch", "run"], "left_semi")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        if not self._committed().filter(F.col("batch") == batch_id).isEmpty():
            return
        run = f"r{uuid.uuid4().hex[:12]}"

        def write(df: DataFrame, name: str, partition_by=None) -> str:
            folder = join(self.path(name), f"batch={batch_id}", f"run={run}")
            write_table(df, folder, partition_by=partition_by)
            return folder

        rows = normalize_catalog(batch)
        raw_cols = list(cleaning.RAW_COLUMNS)
        grouped = (
            cleaning.distinct_raw_rows(rows)
            .withColumn("fp", cleaning.fingerprint(raw_cols))
            .withColumn("day", utc_day("ingested_at"))
            .withColumn("valid", cleaning.keep_row())
            .persist()
        )
        days = [r["day"] for r in grouped.select("day").distinct().collect()]
        seen = self._earlier("seen", batch_id, "fp string, day date")
        day_filter = F.col("day").isin([d for d in days if d is not None])
        if any(d is None for d in days):
            day_filter = day_filter | F.col("day").isNull()
        seen = seen.filter(day_filter).select("fp").distinct()
        marked = with_was_seen(grouped, seen)

        accepted = marked.filter(F.col("valid") & ~F.col("was_seen"))
        clean = cleaning.type_columns(accepted)
        reason = F.coalesce(cleaning.drop_reason(), F.lit("duplicate"))
        dropped = (
            F.when(~F.col("valid"), F.col("copies"))
            .when(F.col("was_seen"), F.col("copies"))
            .otherwise(F.col("copies") - 1)
        )
        rejected = marked.select(*raw_cols, reason.alias("reason"), dropped.cast("bigint").alias("dropped")).filter(
            F.col("dropped") > 0
        )
        clean_folder = write(clean, "clean")
        write(rejected, "rejected")
        # Range partitioning on (day, fp) writes few files per day and still
        # splits a day that holds a large share of the batch across tasks.
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        seen_rows = accepted.select("fp", "day").repartitionByRange(parts, "day", "fp")
        write(seen_rows, "seen", ["day"])
        marked.unpersist()
        grouped.unpersist()

        features = feat.engineer_features(spark.read.parquet(clean_folder))
        features = features.persist()
        write(tier_partials(features), "tier_partial")
        write(genre_partials(features), "genre_partial")
        write(correlation_partials(features), "corr_partial")
        features.unpersist()
        done = spark.createDataFrame([(batch_id, run)], "batch long, run string").coalesce(1)
        done.write.mode("append").parquet(self.path("committed"))

    # -- running ----------------------------------------------------------

    def start(self, available_now: bool = True) -> StreamingQuery:
        stream = read_catalog_stream(self.spark, self.source, self.files_per_trigger)
        writer = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.path("_checkpoint"))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def run_until_caught_up(self) -> None:
        """Process every file present now, then stop."""
        q = self.start(available_now=True)
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"catalog stream failed: {q.exception()}")

    # -- reading results --------------------------------------------------

    def _all(self, name: str) -> DataFrame:
        rows = self.spark.read.parquet(self.path(name))
        return rows.join(F.broadcast(self._committed()), ["batch", "run"], "left_semi").drop("batch", "run")

    def clean_table(self) -> DataFrame:
        return self._all("clean").select(*cleaning.CLEAN_COLUMNS)

    def rejected_table(self) -> DataFrame:
        """Drop counts summed over batches per distinct raw row, as the batch quarantine."""
        raw_cols = list(cleaning.RAW_COLUMNS)
        return self._all("rejected").groupBy(*raw_cols, "reason").agg(F.sum("dropped").cast("bigint").alias("dropped"))

    def tier_report(self) -> DataFrame:
        merged = self._all("tier_partial").groupBy("price_tier").agg(merged_mean("s").alias("avg_success"))
        return merged.select("price_tier", round_fixed("avg_success").alias("avg_success")).orderBy("price_tier")

    def genre_report(self) -> DataFrame:
        p = self._all("genre_partial")
        merged = p.groupBy("genre").agg(*[merged_mean(m).alias(m) for m in rp.GENRE_REPORT_METRICS])
        return merged.select("genre", *[round_fixed(m).alias(m) for m in rp.GENRE_REPORT_METRICS]).orderBy("genre")

    def correlation_report(self) -> DataFrame:
        return merged_correlations(self._all("corr_partial"))


def with_was_seen(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Add ``was_seen``: whether the fingerprint ``fp`` is among the distinct ones of ``seen``.

    Without any, as in a first batch, the rows are not shuffled and stored again.
    """
    if seen.isEmpty():
        return rows.withColumn("was_seen", F.lit(False))
    marked = rows.join(seen.withColumn("was_seen", F.lit(True)), "fp", "left")
    return marked.withColumn("was_seen", F.coalesce("was_seen", F.lit(False))).persist()


def tier_partials(features: DataFrame) -> DataFrame:
    """Per tier, the mergeable mean parts of the rows the tier report keeps."""
    kept = rp.tier_means_input(features)
    return kept.groupBy("price_tier").agg(*mean_parts("success_metric", "s"))


def genre_partials(features: DataFrame) -> DataFrame:
    """Per allowed genre, the mergeable mean parts of the rows the genre report keeps.

    Rows are summed by whole genre string first, so that measures are
    converted once for each row and not for each of its genres.
    """
    src = dict(zip(rp.GENRE_REPORT_METRICS, rp.GENRE_MEASURES))
    whole = rp.measured_rows(features).groupBy("genres").agg(*[p for m in rp.GENRE_REPORT_METRICS for p in mean_parts(src[m], m)])
    tagged = whole.select(rp.genre_tags(), *whole.columns[1:]).filter(F.col("genre").isin(*rp.REPORT_GENRES))
    return tagged.groupBy("genre").agg(*[p for m in rp.GENRE_REPORT_METRICS for p in merged_parts(m)])


def correlation_partials(features: DataFrame) -> DataFrame:
    """Per feature, count, means and co-moments with the score of the kept rows."""
    cols = [c for _, c in rp.CORRELATION_FEATURES] + ["success_metric"]
    kept = features.filter(rp.all_present(*cols))
    y = F.col("success_metric")
    parts = []
    for label, c in rp.CORRELATION_FEATURES:
        x = F.col(c)
        parts.append(kept.agg(
            F.lit(label).alias("feature"),
            F.count(F.lit(1)).alias("n"),
            F.avg(x).alias("mx"), F.avg(y).alias("my"),
            (F.var_pop(x) * F.count(F.lit(1))).alias("m2x"),
            (F.var_pop(y) * F.count(F.lit(1))).alias("m2y"),
            (F.covar_pop(x, y) * F.count(F.lit(1))).alias("cxy"),
            F.min(x).alias("min_x"), F.max(x).alias("max_x"), F.min(y).alias("min_y"), F.max(y).alias("max_y"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n") > 0)


def merged_correlations(partials: DataFrame) -> DataFrame:
    """Merge per-batch co-moments (pairwise update) and form the rounded correlations."""
    spark = partials.sparkSession
    totals = partials.groupBy("feature").agg(
        (F.sum(F.col("n") * F.col("mx")) / F.sum("n")).alias("total_mx"),
        (F.sum(F.col("n") * F.col("my")) / F.sum("n")).alias("total_my"),
    )
    j = partials.join(totals, "feature")
    merged = j.groupBy("feature").agg(
        F.sum(F.col("m2x") + F.col("n") * (F.col("mx") - F.col("total_mx")) ** 2).alias("total_m2x"),
        F.sum(F.col("m2y") + F.col("n") * (F.col("my") - F.col("total_my")) ** 2).alias("total_m2y"),
        F.sum(
            F.col("cxy") + F.col("n") * (F.col("mx") - F.col("total_mx")) * (F.col("my") - F.col("total_my"))
        ).alias("total_cxy"),
        # Merged means leave a rounding residue, so equal values are told by their bounds.
        ((F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))).alias("varied"),
        # NaN is above all numbers, so the bounds show every value that is not finite.
        F.bool_and(reduce(and_, [is_finite(c) for c in ("min_x", "max_x", "min_y", "max_y")])).alias("finite"),
    )
    m2x, m2y, cxy = F.col("total_m2x"), F.col("total_m2y"), F.col("total_cxy")
    corr = F.when(~F.col("finite"), F.lit(float("nan"))).when(F.col("varied") & (m2x != 0) & (m2y != 0), F.try_divide(cxy, F.sqrt(m2x * m2y)))
    labels = spark.createDataFrame([(label, i) for i, (label, _) in enumerate(rp.CORRELATION_FEATURES)], "feature string, i int")
    return (
        labels.join(merged, "feature", "left")
        .orderBy("i")
        .select("feature", round_fixed(F.coalesce(corr, F.lit(0.0))).alias("correlation"))
    )
