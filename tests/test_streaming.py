"""The incremental catalog stream equals the batch jobs, across restarts and replays."""

import os
import pathlib
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ludometrics.functions.numeric import merged_mean
from ludometrics.operators import cleaning, features as feat, reports
from ludometrics.streaming.catalog_stream import CatalogStream, genre_partials, with_was_seen

from .oracle import sorted_rows, _same


def _assert_rows_equal(a, b):
    ra, rb = sorted_rows(a.collect()), sorted_rows(b.collect())
    assert len(ra) == len(rb)
    assert all(_same(x, y, 1e-9) for x, y in zip(ra, rb))


@pytest.fixture(scope="module")
def landing(data_root, tmp_path_factory):
    """The sf0.01 catalog cut into five landing files, in ingestion order."""
    table = pq.read_table(os.path.join(data_root, "sf0.01", "game_catalog.parquet"))
    folder = tmp_path_factory.mktemp("landing")
    n = table.num_rows
    step = n // 5 + 1
    files = []
    for i in range(5):
        part = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), part)
        files.append(part)
    return folder, files, table


def test_stream_matches_batch_after_restart_and_replay(spark, landing, tmp_path):
    folder, files, table = landing
    src = tmp_path / "src"
    src.mkdir()
    out = str(tmp_path / "out")
    # First run sees two files, one per micro-batch.
    for f in files[:2]:
        os.link(f, src / f.name)
    stream = CatalogStream(spark, str(src), out, files_per_trigger=1)
    stream.run_until_caught_up()
    # The rest lands; the restarted stream resumes from its checkpoint.
    for f in files[2:]:
        os.link(f, src / f.name)
    stream.run_until_caught_up()
    # Forget the last commit: the last batch is replayed and must not double count.
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    before = {f: f.stat().st_mtime_ns for f in pathlib.Path(out).rglob("part-*.parquet")}
    stream.run_until_caught_up()
    assert {f: f.stat().st_mtime_ns for f in before} == before

    # An attempt that stopped before its end left rows that must not be read.
    last_run = next(pathlib.Path(out, "clean", f"batch={last}").iterdir())
    shutil.copytree(last_run, last_run.with_name("run=stopped"))

    raw = spark.read.parquet(str(src))
    _assert_rows_equal(stream.clean_table(), cleaning.clean_catalog(raw))
    batch_rejected = cleaning.rejected_rows(raw).select(*cleaning.RAW_COLUMNS, "reason", "dropped")
    _assert_rows_equal(stream.rejected_table(), batch_rejected)
    features = feat.engineer_features(cleaning.clean_catalog(raw))
    _assert_rows_equal(stream.tier_report(), reports.price_tier_report(features))
    _assert_rows_equal(stream.genre_report(), reports.genre_report(features))
    _assert_rows_equal(stream.correlation_report(), reports.correlation_report(features))


def test_only_batches_after_others_are_joined_with_what_they_saw(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "fp string, n int")
    seen = spark.createDataFrame([("b",)], "fp string")
    first, later = with_was_seen(rows, seen.where("false")), with_was_seen(rows, seen)
    assert {r.fp: r.was_seen for r in first.collect()} == {"a": False, "b": False}
    assert {r.fp: r.was_seen for r in later.collect()} == {"a": False, "b": True}
    later.unpersist()
    assert "Join" not in first._jdf.queryExecution().optimizedPlan().toString()


def test_genre_partials_sum_whole_genre_strings_first(spark):
    rows = [("Action; Indie;Action", 1.5), ("Action; Indie;Action", 2.25), ("Indie", 4.0), ("Indie", 1e40), ("RPG", None), ("other", 3.0), (None, 1.0)]
    features = spark.createDataFrame(rows, "genres string, success_metric double")
    features = features.select("*", *[F.col("success_metric").alias(c) for c in reports.GENRE_MEASURES[1:]], F.lit("Low").alias("price_tier"))
    partials = genre_partials(features)
    merged = partials.groupBy("genre").agg(*[merged_mean(m).alias(m) for m in reports.GENRE_REPORT_METRICS])
    assert sorted(merged.collect()) == sorted(reports.genre_means(features).collect())
    plan = partials._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.rindex("Aggregate [genres")
