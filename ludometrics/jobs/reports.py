"""Report jobs: tier, genre and correlation reports and their breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.numeric import round_fixed
from ..operators import cleaning
from ..operators import features as feat
from ..operators import report_text as rt
from ..operators import reports as rp
from ..session import materialize
from ..sources.sinks import write_text
from ..sources.tables import read_game_catalog
from ..sources.versions import new_version
from .catalog import load_features
from .sqltext import CATALOG_WITH as _W
from .sqltext import exact_mean as _mean
from .sqltext import REPORT_GENRES_SQL as _GENRES
from .sqltext import pearson as _pearson
from .sqltext import round2 as _round2
from .sqltext import strip as _strip


def price_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean success score per price tier, also written as text lines."""
    means = materialize(rp.tier_means(load_features(spark, data_dir)))
    with new_version(spark, "tier-report") as folder:
        write_text(rt.tier_lines(means).coalesce(1), folder)
    return means.select("price_tier", round_fixed("avg_success").alias("avg_success")).orderBy("price_tier")


def genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four means per genre, also written as text lines."""
    means = materialize(rp.genre_means(load_features(spark, data_dir)))
    with new_version(spark, "genre-report") as folder:
        write_text(rt.genre_lines(means).coalesce(1), folder)
    return means.select("genre", *[round_fixed(m).alias(m) for m in rp.GENRE_REPORT_METRICS]).orderBy("genre")


def platform_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre means for each platform, unrounded."""
    raw = read_game_catalog(spark, data_dir)
    clean = cleaning.clean_catalog(raw, extra=feat.owners_midpoint_from_raw(), text=("genres", "platforms"))
    return rp.platform_report(clean)


def correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three correlations with the success score, also written as text lines."""
    values = materialize(rp.correlation_values(load_features(spark, data_dir)))
    with new_version(spark, "correlation-report") as folder:
        write_text(rt.correlation_lines(values).coalesce(1), folder)
    return values.select("feature", round_fixed("correlation").alias("correlation"))


def genre_tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.genre_tier_breakdown(load_features(spark, data_dir))


def free_share_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.free_share_by_genre(load_features(spark, data_dir))


def weights_on_cleaned_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.weights_input_counts(load_features(spark, data_dir))


def learn_success_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weights of the success score's inputs as shares of their sum."""
    from ..operators.regression import learn_weights

    return learn_weights(spark, load_features(spark, data_dir))


# Equivalent SQL (DuckDB dialect) stating what the jobs above return.

PRICE_TIER_REPORT_SQL = _W + f"""
SELECT price_tier, {_round2(_mean('success_metric'))} AS avg_success
FROM features
WHERE price_tier IS NOT NULL AND {_strip('price_tier')} NOT IN ('', '0')
  AND success_metric IS NOT NULL AND success_metric >= 0 AND success_metric <> 'Infinity'::DOUBLE
GROUP BY price_tier ORDER BY price_tier"""
_OCCURRENCES = f""", occ AS (
  SELECT * FROM (
    SELECT {_strip("unnest(string_split(genres, ';'))")} AS genre, success_metric, average_playtime,
           positive_ratings, price, price_tier
    FROM features
    WHERE genres IS NOT NULL AND success_metric IS NOT NULL AND average_playtime IS NOT NULL
      AND positive_ratings IS NOT NULL AND price IS NOT NULL
  ) t WHERE genre IN {_GENRES}
)"""
GENRE_REPORT_SQL = _W + _OCCURRENCES + f"""
SELECT genre, {_round2(_mean('success_metric'))} AS avg_success, {_round2(_mean('average_playtime'))} AS avg_playtime,
       {_round2(_mean('positive_ratings'))} AS avg_positive_ratings, {_round2(_mean('price'))} AS avg_price
FROM occ GROUP BY genre ORDER BY genre"""
GENRE_TIER_BREAKDOWN_SQL = _W + _OCCURRENCES + f"""
SELECT genre, price_tier, CAST(count(*) AS BIGINT) AS occurrences, {_mean('success_metric')} AS avg_success
FROM occ GROUP BY genre, price_tier"""
_KEPT = """, kept AS (
  SELECT * FROM features WHERE positive_ratings IS NOT NULL AND negative_ratings IS NOT NULL
    AND sentiment_score IS NOT NULL AND success_metric IS NOT NULL
)"""
CORRELATION_REPORT_SQL = _W + _KEPT + f"""
SELECT 'Positive Ratings' AS feature,
       {_round2(f"COALESCE({_pearson('positive_ratings', 'success_metric')}, 0.0)")} AS correlation FROM kept
UNION ALL
SELECT 'Negative Ratings', {_round2(f"COALESCE({_pearson('negative_ratings', 'success_metric')}, 0.0)")} FROM kept
UNION ALL
SELECT 'Sentiment Score', {_round2(f"COALESCE({_pearson('sentiment_score', 'success_metric')}, 0.0)")} FROM kept"""
FREE_SHARE_BY_GENRE_SQL = _W + f"""
, numbered AS (
  SELECT row_number() OVER () AS rid, genres, CASE WHEN price = 0 THEN 1 ELSE 0 END AS is_free
  FROM features WHERE genres IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
), t AS (
  SELECT DISTINCT rid, genre, is_free FROM (
    SELECT rid, {_strip("unnest(string_split(genres, ';'))")} AS genre, is_free FROM numbered
  ) x WHERE genre IN {_GENRES}
)
SELECT genre, CAST(count(*) AS BIGINT) AS games, CAST(sum(is_free) AS BIGINT) AS free_games,
       sum(is_free) / count(*) AS free_share
FROM t GROUP BY genre"""
WEIGHTS_ON_CLEANED_ROWS_ONLY_SQL = _W + """
SELECT CAST(count(*) AS BIGINT) AS feature_rows,
       CAST(count(*) FILTER (WHERE positive_ratings IS NOT NULL AND NOT isnan(positive_ratings)
            AND average_playtime IS NOT NULL AND NOT isnan(average_playtime)
            AND owners_numeric IS NOT NULL
            AND success_metric IS NOT NULL AND NOT isnan(success_metric)) AS BIGINT) AS used_rows,
       CAST(count(*) - count(*) FILTER (WHERE positive_ratings IS NOT NULL AND NOT isnan(positive_ratings)
            AND average_playtime IS NOT NULL AND NOT isnan(average_playtime)
            AND owners_numeric IS NOT NULL
            AND success_metric IS NOT NULL AND NOT isnan(success_metric)) AS BIGINT) AS dropped_rows
FROM features"""
