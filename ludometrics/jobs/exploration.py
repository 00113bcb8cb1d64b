"""Exploration jobs over the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import exploration as ex
from ..operators import factors
from ..session import materialize
from ..operators import cleaning
from ..operators import features as feat
from ..sources.tables import read_game_catalog
from .catalog import load_features
from .sqltext import CATALOG_WITH as _W
from .sqltext import exact_mean as _mean
from .sqltext import pearson as _pearson


def success_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly and how surely each numeric feature goes with success."""
    return factors.success_factors(load_features(spark, data_dir))


def top_genres_by_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.top_genres_by_success(load_features(spark, data_dir))


def top_genres_by_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.top_genres_by_playtime(load_features(spark, data_dir))


def price_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.price_tier_summary(load_features(spark, data_dir))


def top_sentiments_by_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.top_sentiments_by_success(load_features(spark, data_dir))


def playtime_by_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.playtime_by_price_range(load_features(spark, data_dir))


def price_success_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.price_success_corr(load_features(spark, data_dir))


def ratings_success_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.ratings_success_corr(load_features(spark, data_dir))


def explore_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exploratory sections in one long table (section, key, metric, value)."""
    return ex.explore(materialize(load_features(spark, data_dir)))


def _clean_with_owners(spark: SparkSession, data_dir: str, text_col: str) -> DataFrame:
    raw = read_game_catalog(spark, data_dir)
    return cleaning.clean_catalog(raw, extra=feat.owners_midpoint_from_raw(), text=(text_col,))


def developer_success_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, mean success score and free share per developer."""
    return ex.developer_summary(_clean_with_owners(spark, data_dir, "developer"))


def release_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and mean success score per release year."""
    return ex.release_year_trend(_clean_with_owners(spark, data_dir, "release_date"))


# Equivalent SQL (DuckDB dialect) stating what the jobs above return.

_TOKENS = """, tokens AS (
  SELECT unnest(string_split(genres, ';')) AS genre, success_metric, average_playtime
  FROM features WHERE genres IS NOT NULL AND genres NOT IN ('', '0')
)"""
TOP_GENRES_BY_SUCCESS_SQL = _W + _TOKENS + f"""
SELECT genre, {_mean('success_metric')} AS avg_success FROM tokens GROUP BY genre
ORDER BY avg_success DESC NULLS LAST, genre LIMIT 10"""
TOP_GENRES_BY_PLAYTIME_SQL = _W + _TOKENS + f"""
SELECT genre, {_mean('average_playtime')} AS avg_playtime FROM tokens GROUP BY genre
ORDER BY avg_playtime DESC NULLS LAST, genre LIMIT 10"""
PRICE_TIER_SUMMARY_SQL = _W + f"""
SELECT CASE WHEN price = 0 THEN 'Free' WHEN price <= 10 THEN 'Low'
            WHEN price > 10 AND price <= 30 THEN 'Medium' ELSE 'High' END AS price_tier,
       {_mean('success_metric')} AS avg_success, CAST(count(*) AS BIGINT) AS game_count
FROM features GROUP BY 1"""
TOP_SENTIMENTS_BY_SUCCESS_SQL = _W + f"""
SELECT sentiment_score, {_mean('success_metric')} AS avg_success FROM features GROUP BY sentiment_score
ORDER BY avg_success DESC NULLS LAST, sentiment_score ASC NULLS LAST LIMIT 10"""
PLAYTIME_BY_PRICE_RANGE_SQL = _W + f"""
SELECT CASE WHEN price < 10 THEN '<10' WHEN price >= 10 AND price < 30 THEN '10-30' ELSE '30+' END AS price_range,
       {_mean('average_playtime')} AS avg_playtime
FROM features GROUP BY 1"""
PRICE_SUCCESS_CORR_SQL = _W + f"""
SELECT {_pearson('COALESCE(price, 0.0)', 'COALESCE(success_metric, 0.0)')} AS correlation FROM features"""
RATINGS_SUCCESS_CORR_SQL = _W + f"""
SELECT {_pearson('COALESCE(positive_ratings, 0.0)', 'COALESCE(success_metric, 0.0)')} AS correlation FROM features"""
DEVELOPER_SUCCESS_SUMMARY_SQL = _W + """
SELECT developer, CAST(count(*) AS BIGINT) AS games, avg(success_metric) AS avg_success,
       avg(CASE WHEN price = 0 THEN 1 ELSE 0 END) AS free_share
FROM scored GROUP BY developer"""
RELEASE_YEAR_TREND_SQL = _W + """
SELECT CASE WHEN regexp_matches(release_date, '^\\d{4}-\\d{2}-\\d{2}$') THEN CAST(substr(release_date, 1, 4) AS INTEGER)
            WHEN regexp_matches(release_date, '^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \\d{1,2}, \\d{4}$')
            THEN CAST(right(release_date, 4) AS INTEGER) END AS release_year,
       CAST(count(*) AS BIGINT) AS games, avg(success_metric) AS avg_success
FROM scored GROUP BY 1"""
_FACTOR_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS x, success_metric AS y FROM features" for c in factors.FACTORS
)
_RANKS = "rank() OVER (PARTITION BY feature ORDER BY {0}) + (count(*) OVER (PARTITION BY feature, {0}) - 1) / 2"
SUCCESS_FACTORS_SQL = _W + f""", points AS (SELECT * FROM ({_FACTOR_ROWS}) p WHERE isfinite(x) AND isfinite(y)),
ranked AS (SELECT *, {_RANKS.format('x')} AS rx, {_RANKS.format('y')} AS ry FROM points),
r AS (
  SELECT feature, count(*) AS pairs, {_pearson('x', 'y')} AS r, {_pearson('rx', 'ry')} AS ranks,
         1.959964 / sqrt(greatest(count(*) - 3, 1)) AS width
  FROM ranked GROUP BY feature
)
SELECT feature, pairs, r AS correlation, tanh(atanh(r) - width) AS low, tanh(atanh(r) + width) AS high,
       abs(atanh(r)) > width AS significant, ranks AS rank_correlation
FROM r"""
