"""The three catalog reports (tier, genre, correlation) and related breakdowns.

Reports drop a whole row when any of their measures is missing, and round
their means only at output, as Python's '%.2f' does.  Each report is one
aggregation with partial (map-side) aggregation, so a hot genre or tier only
costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import catalog as fc
from ..functions.numeric import exact_mean, pearson, round_fixed
from ..functions.text import strip_whitespace

# Genres the genre report keeps, matched case-sensitively after stripping.
REPORT_GENRES = (
    "Action", "Adventure", "Casual", "Indie", "Massively Multiplayer",
    "Racing", "RPG", "Simulation", "Sports", "Strategy", "Early Access",
    "Violent", "Gore",
)
PLATFORMS = ("windows", "mac", "linux")
# Features the correlation report relates to the success score: label, column.
CORRELATION_FEATURES = (
    ("Positive Ratings", "positive_ratings"),
    ("Negative Ratings", "negative_ratings"),
    ("Sentiment Score", "sentiment_score"),
)
GENRE_MEASURES = ("success_metric", "average_playtime", "positive_ratings", "price")


def all_present(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def tier_means_input(features: DataFrame) -> DataFrame:
    """Rows the tier report keeps: a valid tier and a finite, non-negative score.

    A row counts when its stripped tier is not '' or '0' and its score is
    present, not negative and not +infinity (NaN passes).
    """
    tier = strip_whitespace("price_tier")
    s = F.col("success_metric")
    keep = (
        F.col("price_tier").isNotNull() & ~tier.isin("", "0")
        & s.isNotNull() & (s >= 0) & (s != F.lit(float("inf")))
    )
    return features.filter(keep)


def tier_means(features: DataFrame) -> DataFrame:
    """Unrounded mean score per stored tier over the rows the report keeps."""
    return tier_means_input(features).groupBy("price_tier").agg(exact_mean("success_metric").alias("avg_success"))


def price_tier_report(features: DataFrame) -> DataFrame:
    return (
        tier_means(features)
        .select("price_tier", round_fixed("avg_success").alias("avg_success"))
        .orderBy("price_tier")
    )


def measured_rows(features: DataFrame) -> DataFrame:
    """Rows the genre report keeps: with genres and all four measures."""
    return features.filter(all_present(*GENRE_MEASURES, "genres"))


def genre_tags() -> Column:
    """One row per stripped tag of the genre string."""
    return F.explode(fc.genre_tokens("genres", strip=True)).alias("genre")


def genre_occurrences(features: DataFrame, allowed=REPORT_GENRES) -> DataFrame:
    """One row per allowed, stripped genre tag occurrence of a fully measured row."""
    return measured_rows(features).select(
        genre_tags(), "success_metric", "average_playtime", "positive_ratings", "price", "price_tier",
    ).filter(F.col("genre").isin(*allowed))


GENRE_REPORT_METRICS = ("avg_success", "avg_playtime", "avg_positive_ratings", "avg_price")


def _measure_means() -> list:
    return [exact_mean(c).alias(name) for c, name in zip(GENRE_MEASURES, GENRE_REPORT_METRICS)]


def genre_means(features: DataFrame, allowed=REPORT_GENRES) -> DataFrame:
    """Unrounded means of score, playtime, positive ratings and price per genre."""
    return genre_occurrences(features, allowed).groupBy("genre").agg(*_measure_means())


def platform_report(clean: DataFrame, allowed=REPORT_GENRES) -> DataFrame:
    """The unrounded genre means for each platform; a game counts in full under each of its own.

    Needs cleaned rows carrying ``owners_numeric``.
    """
    score = fc.success_metric("positive_ratings", "average_playtime", "owners_numeric")
    kept = clean.withColumn("success_metric", score).filter(all_present(*GENRE_MEASURES, "genres"))
    platforms = F.array_intersect(fc.genre_tokens("platforms", strip=True), F.array(*map(F.lit, PLATFORMS)))
    tagged = kept.select(F.explode(platforms).alias("platform"), "genres", *GENRE_MEASURES)
    tags = F.explode(fc.genre_tokens("genres", strip=True)).alias("genre")
    rows = tagged.select("platform", tags, *GENRE_MEASURES).filter(F.col("genre").isin(*allowed))
    return rows.groupBy("platform", "genre").agg(*_measure_means())


def genre_report(features: DataFrame, allowed=REPORT_GENRES) -> DataFrame:
    means = genre_means(features, allowed)
    return means.select(
        "genre", *[round_fixed(m).alias(m) for m in GENRE_REPORT_METRICS]
    ).orderBy("genre")


def correlation_values(features: DataFrame) -> DataFrame:
    """Unrounded correlations (0 when undefined), one row per feature label."""
    cols = [c for _, c in CORRELATION_FEATURES] + ["success_metric"]
    kept = features.filter(all_present(*cols))
    agg = kept.agg(
        *[F.coalesce(pearson(c, "success_metric"), F.lit(0.0)).alias(c) for _, c in CORRELATION_FEATURES]
    )
    return agg.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(label).alias("feature"), F.col(c).alias("correlation"))
                for label, c in CORRELATION_FEATURES
            ])
        ).alias("r")
    ).select("r.feature", "r.correlation")


def correlation_report(features: DataFrame) -> DataFrame:
    return correlation_values(features).select("feature", round_fixed("correlation").alias("correlation"))


def genre_tier_breakdown(features: DataFrame, allowed=REPORT_GENRES) -> DataFrame:
    """Occurrences and unrounded mean score per allowed genre within each tier."""
    return genre_occurrences(features, allowed).groupBy("genre", "price_tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences"),
        exact_mean("success_metric").alias("avg_success"),
    )


def free_share_by_genre(features: DataFrame, allowed=REPORT_GENRES) -> DataFrame:
    """Share of free games per allowed genre; a tag repeated in a row counts once."""
    p = F.col("price")
    kept = features.filter(F.col("genres").isNotNull() & p.isNotNull() & ~F.isnan(p))
    rows = kept.select(
        F.explode(F.array_distinct(fc.genre_tokens("genres", strip=True))).alias("genre"),
        fc.is_free("price").alias("free"),
    ).filter(F.col("genre").isin(*allowed))
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.sum("free").cast("bigint").alias("free_games"),
    ).select("genre", "games", "free_games", (F.col("free_games") / F.col("games")).alias("free_share"))


def weights_input_counts(features: DataFrame) -> DataFrame:
    """Feature rows, rows usable by the weight learner, and rows dropped."""
    from .regression import usable_rows_condition

    used = usable_rows_condition()
    return features.agg(
        F.count(F.lit(1)).cast("bigint").alias("feature_rows"),
        F.count_if(used).cast("bigint").alias("used_rows"),
    ).select("feature_rows", "used_rows", (F.col("feature_rows") - F.col("used_rows")).alias("dropped_rows"))
