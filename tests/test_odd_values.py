"""Values at the edge of what the jobs accept, on made-up rows."""

from datetime import datetime

from pyspark.sql import functions as F

from ludometrics.functions.numeric import exact_mean
from ludometrics.functions.text import parse_float, parse_whole
from ludometrics.operators.cleaning import fingerprint
from ludometrics.operators.features import scaled_price
from ludometrics.streaming.catalog_stream import CatalogStream, merged_correlations, utc_day


def test_mean_of_very_large_and_very_small_values(spark):
    def mean(*values):
        return spark.createDataFrame([(v,) for v in values], "x double").select(exact_mean("x")).first()[0]

    assert mean(1e33, 1.0) == (1e33 + 1.0) / 2
    assert mean(4e-7, 2e-7) == (4e-7 + 2e-7) / 2
    assert mean(0.1, 0.2, None) == 0.3 / 2
    assert mean(*[9e31] * 3) == 9e31
    assert mean() is None


def test_catalog_numbers_have_no_underscores(spark):
    row = spark.createDataFrame([("1_000",)], "x string").select(
        parse_float("x"), parse_float("x", underscores=False), parse_whole("x"), parse_whole("x", underscores=False)
    ).first()
    assert tuple(row) == (1000.0, None, 1000, None)


def test_all_nan_prices_stay_nan(spark):
    row = scaled_price(spark.createDataFrame([(float("nan"),)], "price double")).first()
    assert row.price_scaled != row.price_scaled


def test_fingerprints_keep_microseconds_in_any_time_zone(spark):
    rows = spark.createDataFrame([(datetime(2026, 1, 1, 23, 0, 0, 1),), (datetime(2026, 1, 1, 23, 0, 0, 2),)], "ingested_at timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    marked = rows.select(fingerprint(["ingested_at"]), utc_day("ingested_at").cast("string"))
    here = marked.collect()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        there = marked.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert here == there and here[0][0] != here[1][0]


def test_stream_goes_on_after_a_batch_without_usable_rows(spark, scratch):
    stream = CatalogStream(spark, "unused", scratch)
    columns = "appid string, name string, price string, ingested_at timestamp"
    stream.process_batch(spark.createDataFrame([(None, None, "1", datetime(2026, 1, 1))], columns), 0)
    stream.process_batch(spark.createDataFrame([("10", "Game", "1", datetime(2026, 1, 1))], columns), 1)
    assert stream.clean_table().count() == 1


def test_merged_correlation_of_equal_values_is_zero(spark):
    label = "sentiment_score"
    rows = [(label, 3, 0.1, 0.7, 1e-18, 1e-18, 1e-18, 0.1, 0.1, 0.7, 0.7), (label, 7, 0.1 + 1e-17, 0.7, 0.0, 1e-18, 1e-18, 0.1, 0.1, 0.7, 0.7)]
    names = "feature string, n long, mx double, my double, m2x double, m2y double, cxy double, min_x double, max_x double, min_y double, max_y double"
    assert merged_correlations(spark.createDataFrame(rows, names)).agg(F.max(F.abs("correlation"))).first()[0] == 0
