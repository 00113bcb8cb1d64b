"""Current listings and the genre report per platform, on small made-up catalogs."""

import datetime as dt
import math
import os

from ludometrics.jobs import catalog, reports
from ludometrics.operators import cleaning
from ludometrics.operators.features import owners_midpoint_from_raw
from ludometrics.operators.reports import platform_report
from ludometrics.sources.tables import normalize_catalog


def _key(row):
    """Order of rows of one app: time, then columns in order; null lowest, NaN highest."""
    def part(v):
        if v is None:
            return (0, 0)
        if isinstance(v, float) and math.isnan(v):
            return (2, 0)
        return (1, v.encode() if isinstance(v, str) else v)

    return [part(row["ingested_at"]), *[part(row[c]) for c in cleaning.CLEAN_COLUMNS if c != "ingested_at"]]


def test_current_catalog_equals_brute_force(spark, data_root):
    for folder in ("odd", "sf0.001"):
        data_dir = os.path.join(data_root, folder)
        best = {}
        for row in catalog.load_clean(spark, data_dir).collect():
            if row["app_id"] not in best or _key(row) > _key(best[row["app_id"]]):
                best[row["app_id"]] = row
        got = {r["app_id"]: r for r in catalog.current_catalog(spark, data_dir).collect()}
        assert {k: _key(r) for k, r in got.items()} == {k: _key(r) for k, r in best.items()}


def test_later_export_is_merged(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [("10", "Old", "1", day), ("20", "Only", None, day), ("10", "New", None, day + dt.timedelta(days=1)), ("10", "Same day", "3", day)]
    raw = normalize_catalog(spark.createDataFrame(rows, "appid string, name string, price string, ingested_at timestamp"))
    clean = cleaning.type_columns(raw)
    whole = cleaning.latest_listings(clean)
    first = cleaning.latest_listings(clean.filter("name in ('Old', 'Only')"))
    merged = cleaning.latest_listings(first.unionByName(clean.filter("name in ('New', 'Same day')")))
    assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))
    assert {r["app_id"]: (r["name"], r["price"]) for r in whole.collect()} == {10: ("New", None), 20: ("Only", None)}


def test_platform_report_by_hand(spark):
    rows = [
        ("1", "A", "Indie; RPG ;Indie", " windows;mac;windows", "10", "0", "0-20", "2"),
        ("2", "B", "Indie", "windows;Mac", "30", "0", "0-20", "5"),
        ("3", "C", "Indie", None, "30", "0", "0-20", "5"),
        ("4", "D", "Indie", "linux", None, "0", "0-20", "5"),
    ]
    names = "appid string, name string, genres string, platforms string, positive_ratings string, average_playtime string, owners string, price string"
    raw = normalize_catalog(spark.createDataFrame(rows, names))
    clean = cleaning.clean_catalog(raw, extra=owners_midpoint_from_raw(), text=("genres", "platforms"))
    got = {(r["platform"], r["genre"]): tuple(r)[2:] for r in platform_report(clean).collect()}
    # Scores: 0.5 * 10 + 0.2 * 10 = 7 and 0.5 * 30 + 0.2 * 10 = 17; the first game has the tag twice.
    assert got == {
        ("windows", "Indie"): ((7 + 7 + 17) / 3, 0.0, 50 / 3, 3.0),
        ("windows", "RPG"): (7.0, 0.0, 10.0, 2.0),
        ("mac", "Indie"): (7.0, 0.0, 10.0, 2.0),
        ("mac", "RPG"): (7.0, 0.0, 10.0, 2.0),
    }


def test_platform_report_has_the_genres_of_the_genre_report(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    found = {r["genre"] for r in reports.platform_report(spark, data_dir).collect()}
    assert found == {r["genre"] for r in reports.genre_report(spark, data_dir).collect()}
