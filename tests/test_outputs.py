"""Outputs that later runs replace, merged exports, listing versions, profiles and CSV, on small made-up rows."""

import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from ludometrics.jobs import catalog
from ludometrics.operators import cleaning
from ludometrics.sources.sinks import write_table
from ludometrics.sources.tables import RAW_TEXT_COLUMNS, normalize_catalog, read_catalog
from ludometrics.sources.versions import current_version, new_version, replaced

DAY = dt.datetime(2026, 1, 1)


def listings(spark, rows, columns="appid string, name string, developer string, publisher string, price string, ingested_at timestamp"):
    return normalize_catalog(spark.createDataFrame(rows, columns))


def test_readers_see_the_last_finished_run_only(spark):
    name = f"test-{dt.datetime.now():%H%M%S%f}"
    assert current_version(spark, name) is None
    replaced(spark.range(3), name)
    with pytest.raises(RuntimeError), new_version(spark, name) as folder:
        write_table(spark.range(5), folder)
        raise RuntimeError("stopped before the end")
    assert spark.read.parquet(current_version(spark, name)).count() == 3
    assert replaced(spark.range(7), name).count() == 7
    assert spark.read.parquet(current_version(spark, name)).count() == 7


def test_later_exports_update_the_written_catalog(spark):
    later = listings(spark, [("10", "New", None, None, "2", DAY + dt.timedelta(1)), ("30", "Third", None, None, "1", DAY)])
    first = listings(spark, [("10", "Old", None, None, "1", DAY), ("20", "Only", None, None, None, DAY)])
    replaced(cleaning.latest_listings(cleaning.type_columns(first)), "current-catalog")
    merged = catalog.merge_export(spark, later)
    whole = cleaning.latest_listings(cleaning.type_columns(first.unionByName(later)))
    assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))
    assert catalog.merge_export(spark, first).count() == 3  # an export merged again changes nothing


def test_versions_start_where_any_value_changes(spark):
    days = [DAY + dt.timedelta(n) for n in range(9)]
    rows = [
        ("10", "A", None, "X", "nan", days[0]),
        ("10", " A ", None, "X", "NaN", days[1]),  # only padding differs
        ("10", "A", "X", None, "nan", days[2]),  # the same text in another column
        ("10", "A", None, "X", "nan", days[3]),  # earlier values return
        ("10", "A", None, "X", "1", days[4]),
        ("10", "B", None, "X", "1", days[4]),  # the larger of two rows of one time counts
        ("20", "Z", None, None, None, days[5]),
        ("20", "Z", None, None, None, days[5]),
    ]
    found = cleaning.listing_versions(cleaning.type_columns(listings(spark, rows))).orderBy("app_id", "version").collect()
    got = [(r.app_id, r.version, r.valid_from, r.valid_to, r.name, r.developer) for r in found]
    assert got == [
        (10, 1, days[0], days[2], "A", None),
        (10, 2, days[2], days[3], "A", "X"),
        (10, 3, days[3], days[4], "A", None),
        (10, 4, days[4], None, "B", None),
        (20, 1, days[5], None, "Z", None),
    ]
    assert math.isnan(found[0].price)


def test_profile_of_odd_values_and_of_no_rows(spark):
    rows = [("10", " a", None, "", "n/a", DAY), ("x", "a", None, " \t", "NaN", DAY), (" 7 ", "A", None, None, " 1 ", DAY), ("10", "a", None, "", "", DAY)]
    raw = listings(spark, rows)
    found = {r.column_name: tuple(r)[1:] for r in cleaning.profile(raw).collect()}
    assert found["appid"] == (4, 0, 0, 1, 3, 1)
    assert found["name"] == (4, 0, 0, 1, 3, 0)
    assert found["developer"] == (4, 4, 0, 0, 0, 0)
    assert found["publisher"] == (4, 1, 3, 0, 2, 0)
    assert found["price"] == (4, 0, 1, 1, 4, 1)
    empty = cleaning.profile(raw.limit(0)).collect()
    assert len(empty) == len(RAW_TEXT_COLUMNS) and all(tuple(r)[1:] == (0,) * 6 for r in empty)


def test_csv_keeps_difficult_text(spark, scratch):
    names = ['He said "no", twice', "back\\slash\\", "ネオン, é", "'single'", "#5; a", '"', "x\\\"y"]
    rows = [(str(i), name, " padded ", "", "1.5", DAY) for i, name in enumerate(names)]
    raw = listings(spark, [*rows, ("99", "", None, None, None, DAY), ("98", "  ", None, None, None, DAY)])
    write_table(raw.withColumnRenamed("appid", "steam_appid").select(*reversed([c if c != "appid" else "steam_appid" for c in raw.columns])), f"{scratch}/export", "csv")
    back = read_catalog(spark, f"{scratch}/export", "csv").where("appid < 90")
    assert {r.appid: (r.name, r.developer) for r in back.collect()} == {r[0]: (r[1], " padded ") for r in rows}
    clean = catalog.import_csv(spark, f"{scratch}/export")
    assert {r.app_id: r.name for r in clean.collect()} == {**dict(enumerate(names)), 98: None}
    written = spark.read.csv(current_version(spark, "imported-catalog"), header=True, escape='"')
    assert written.columns == clean.columns
    assert written.where(F.col("developer") == "padded").count() == len(names)


def longest_generated_method(df, capsys):
    """Bytes of the longest method that Spark generates for a frame."""
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        capsys.readouterr()
        df.select("*").explain("codegen")
    finally:
        conf.set("spark.sql.adaptive.enabled", before)
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))


@pytest.mark.parametrize("job", [cleaning.profile, cleaning.type_columns, cleaning.clean_catalog])
def test_generated_code_is_short_enough_to_be_compiled(spark, capsys, job):
    raw = listings(spark, [("10", "a", None, "", "1.5", DAY)])
    assert longest_generated_method(job(raw), capsys) < 8000  # the JVM only interprets longer methods


def test_only_repeated_rows_are_grouped_whole(spark):
    rows = [(str(i), "Game", None, None, "1", DAY) for i in range(500)]
    raw = listings(spark, [*rows, rows[7], rows[7], rows[9]])
    marked = cleaning.with_repeated(raw).where("repeated")
    assert {r.appid for r in marked.collect()} == {"7", "9"}
    copies = {r.appid: r.copies for r in cleaning.distinct_raw_rows(raw).collect()}
    assert len(copies) == 500 and {k: n for k, n in copies.items() if n > 1} == {"7": 3, "9": 2}


def test_csv_is_written_compressed(spark, scratch):
    write_table(spark.range(1_000).selectExpr("id", "'the same text' AS text"), f"{scratch}/t", "csv")
    assert all(name.endswith(".csv.gz") for name in os.listdir(f"{scratch}/t") if name.startswith("part-"))
    assert spark.read.csv(f"{scratch}/t", header=True).count() == 1_000
