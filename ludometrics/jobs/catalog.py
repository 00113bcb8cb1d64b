"""Catalog jobs: cleaning, features, vocabulary and per-value breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, exploration, features as feat
from ..session import materialize
from ..sources.sinks import write_table
from ..sources.tables import read_catalog, read_game_catalog
from ..sources.versions import current_version, new_version, replaced
from .sqltext import CATALOG_WITH as _W
from .sqltext import CURRENT_WITH as _CURRENT
from .sqltext import blank_null as _blank_null
from .sqltext import py_float as _float
from .sqltext import whole as _whole


def load_clean(spark: SparkSession, data_dir: str, text=None) -> DataFrame:
    return cleaning.clean_catalog(read_game_catalog(spark, data_dir), text=text)


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of the catalog; owner midpoints are parsed once per raw row."""
    raw = read_game_catalog(spark, data_dir)
    clean = cleaning.clean_catalog(raw, extra=feat.owners_midpoint_from_raw(), text=("name", "genres", "owners"))
    return feat.engineer_features(clean)


def load_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current listing of every game, from one scan of the raw export."""
    kept = read_game_catalog(spark, data_dir).filter(cleaning.keep_row())
    return cleaning.latest_listings(cleaning.type_columns(kept))


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned catalog, written as a table: one row per distinct raw row with an id and a name."""
    return replaced(load_clean(spark, data_dir), "clean-catalog")


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table: tiers, rating totals, sentiment, flags, owner midpoint, score.

    The written table also has an indicator column per genre tag.
    """
    return genre_flag_columns(spark, data_dir).select(*feat.FEATURE_COLUMNS)


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current listing of every game, written as a table: one row per app id."""
    return replaced(load_current(spark, data_dir), "current-catalog")


def merge_export(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Bring the written current catalog up to date with a later export.

    The result is that of a run over all exports together, in whatever order
    they come.
    """
    rows = cleaning.type_columns(raw.filter(cleaning.keep_row()))
    folder = current_version(spark, "current-catalog")
    if folder:
        rows = rows.unionByName(spark.read.parquet(folder))
    return replaced(cleaning.latest_listings(rows), "current-catalog")


def import_csv(spark: SparkSession, path: str) -> DataFrame:
    """Clean a catalog export of CSV files and write the cleaned table as CSV.

    Columns are found by header name, in any order.  An empty field is null,
    quoted or not.
    """
    raw = read_catalog(spark, path, "csv")
    raw = raw.select(*[F.nullif(c, F.lit("")).alias(c) if c in cleaning.RAW_TEXT_COLUMNS else c for c in raw.columns])
    clean = materialize(cleaning.clean_catalog(raw))
    with new_version(spark, "imported-catalog") as folder:
        write_table(clean, folder, "csv")
    return clean


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each game's listing with the time it was valid, written as a table."""
    kept = read_game_catalog(spark, data_dir).filter(cleaning.keep_row())
    return replaced(cleaning.listing_versions(cleaning.type_columns(kept)), "listing-history")


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, padding, distinct values and values that cleaning would lose, per column of the raw export."""
    return cleaning.profile(read_game_catalog(spark, data_dir))


def rejected_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows dropped by cleaning, with the reason and the copies dropped; written with all raw columns."""
    q = replaced(cleaning.rejected_rows(read_game_catalog(spark, data_dir)), "rejected-rows")
    return q.select("appid", "name", "ingested_at", "reason", "dropped")


def relisted_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """App ids keeping several rows after cleaning (padded or updated re-exports)."""
    return cleaning.relisted_apps(load_clean(spark, data_dir, text=("name",)))


def catalog_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of the feature table."""
    return exploration.describe_schema(spark, load_features(spark, data_dir))


def catalog_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.table_shape(load_features(spark, data_dir))


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct unstripped genre tags of the cleaned catalog with occurrence counts."""
    return feat.tag_vocabulary(load_clean(spark, data_dir, text=("genres",)))


def approx_tag_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.approx_vocabulary_size(load_clean(spark, data_dir, text=("genres",)))


def owners_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.owners_midpoints(load_features(spark, data_dir))


def price_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.price_buckets(load_features(spark, data_dir))


def scaled_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.scaled_price(load_features(spark, data_dir))


def genre_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.genre_flag_counts(load_features(spark, data_dir))


def genre_flag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with one 0/1 indicator column per genre tag, written as a table."""
    flagged = feat.with_genre_flags(materialize(load_features(spark, data_dir)))
    return replaced(flagged, "features")


# Equivalent SQL (DuckDB dialect) stating what the jobs above return.

CLEAN_CATALOG_SQL = _W + "SELECT * FROM clean"
ENGINEER_FEATURES_SQL = _W + "SELECT * FROM features"
CATALOG_SHAPE_SQL = _W + "SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(15 AS INTEGER) AS column_count FROM features"
TAG_VOCABULARY_SQL = _W + """
SELECT tag, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT unnest(string_split(genres, ';')) AS tag FROM clean WHERE genres IS NOT NULL) t
GROUP BY tag"""
REJECTED_CATALOG_ROWS_SQL = f"""
WITH d AS (SELECT *, count(*) AS copies FROM game_catalog GROUP BY ALL),
r AS (
  SELECT appid, name, ingested_at,
         CASE WHEN {_whole('appid')} IS NULL THEN 'missing_id'
              WHEN name IS NULL THEN 'missing_name' ELSE 'duplicate' END AS reason,
         copies
  FROM d
)
SELECT appid, name, ingested_at, reason,
       CAST(CASE WHEN reason = 'duplicate' THEN copies - 1 ELSE copies END AS BIGINT) AS dropped
FROM r WHERE reason <> 'duplicate' OR copies > 1"""
RELISTED_APPS_SQL = _W + """
SELECT app_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT name) AS BIGINT) AS distinct_names,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM clean GROUP BY app_id HAVING count(*) >= 2"""
OWNERS_MIDPOINTS_SQL = _W + """
SELECT owners, owners_numeric, CAST(count(*) AS BIGINT) AS games FROM features GROUP BY owners, owners_numeric"""
PRICE_BUCKETS_SQL = _W + """
SELECT price,
       CASE WHEN price = 0 THEN 'Free' WHEN price > 0 AND price <= 10 THEN 'Low'
            WHEN price > 10 AND price <= 30 THEN 'Medium' ELSE 'High' END AS price_tier,
       CASE WHEN price = 0 THEN 'Free' WHEN price <= 10 THEN 'Low'
            WHEN price > 10 AND price <= 30 THEN 'Medium' ELSE 'High' END AS eda_tier,
       CASE WHEN price < 10 THEN '<10' WHEN price >= 10 AND price < 30 THEN '10-30' ELSE '30+' END AS price_range,
       CAST(CASE WHEN price = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_free,
       CAST(count(*) AS BIGINT) AS games
FROM features GROUP BY price"""
SCALED_PRICE_SQL = _W + """, p AS (SELECT COALESCE(price, 0.0) AS price FROM features),
b AS (SELECT min(price) AS lo, max(price) AS hi FROM p WHERE NOT isnan(price))
SELECT price,
       CASE WHEN isnan(price) THEN price WHEN hi = lo THEN 0.5 ELSE (price - lo) / (hi - lo) END AS price_scaled,
       CAST(count(*) AS BIGINT) AS games
FROM p, b GROUP BY price, lo, hi"""
GENRE_FLAG_COUNTS_SQL = _W + """, vocab AS (
  SELECT DISTINCT unnest(string_split(genres, ';')) AS tag FROM clean WHERE genres IS NOT NULL
)
SELECT v.tag, 'is_' || replace(v.tag, ' ', '_') AS flag_name,
       CAST(count(f.genres) AS BIGINT) AS rows_flagged
FROM vocab v LEFT JOIN features f ON f.genres IS NOT NULL AND contains(f.genres, v.tag)
GROUP BY v.tag"""
_COLUMNS = ", ".join(cleaning.CLEAN_COLUMNS)
CURRENT_CATALOG_SQL = _CURRENT + f"SELECT {_COLUMNS} FROM listed"
_LISTED = ", ".join(c for c in cleaning.CLEAN_COLUMNS if c not in ("app_id", "ingested_at"))
LISTING_HISTORY_SQL = _CURRENT + f""", compared AS (
  SELECT *, row({_LISTED}) IS DISTINCT FROM lag(row({_LISTED})) OVER (PARTITION BY app_id ORDER BY ingested_at)
            OR row_number() OVER (PARTITION BY app_id ORDER BY ingested_at) = 1 AS is_start
  FROM per_time
)
SELECT app_id, row_number() OVER by_time AS version, ingested_at AS valid_from,
       lead(ingested_at) OVER by_time AS valid_to, {_LISTED}
FROM compared WHERE is_start WINDOW by_time AS (PARTITION BY app_id ORDER BY ingested_at)"""


def _profile_sql(c: str) -> str:
    read = _whole(c) if c in ("appid", "achievements") else _float(c) if c in cleaning.MEASURES else "1"
    blank = f"{_blank_null(c)} IS NULL"
    return f"""SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS nulls,
       count(*) FILTER ({c} IS NOT NULL AND {blank}) AS blanks, count(*) FILTER ({_blank_null(c)} <> {c}) AS padded,
       count(DISTINCT {c}) AS distinct_values, count(*) FILTER (NOT {blank} AND {read} IS NULL) AS lost_values
FROM game_catalog"""


CATALOG_PROFILE_SQL = " UNION ALL ".join(map(_profile_sql, cleaning.RAW_TEXT_COLUMNS))
