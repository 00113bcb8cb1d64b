"""What goes with success: correlations with their certainty, ranks, and prices among peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import is_finite, pearson
from ..session import materialize
from .ranking import running_total_before
from .tags import tag_set

FACTORS = (
    "price", "achievements", "positive_ratings", "negative_ratings", "average_playtime", "owners_numeric", "sentiment_score",
)
NORMAL_975 = 1.959964  # the normal distribution's 97.5% point, for 95% intervals


def _average_ranks(pairs: DataFrame, value: str, rank: str) -> DataFrame:
    """The mean rank of each value within its feature, up to a constant per feature.

    Only distinct values are ordered, by a distributed sort over all
    features; the constant has no effect on a correlation.
    """
    counts = pairs.groupBy(F.struct("feature", F.col(value).alias("value")).alias("at")).agg(F.sum("n").alias("n"))
    placed = running_total_before(counts, "at", "n", "below")
    return placed.select("at.feature", F.col("at.value").alias(value), (F.col("below") + F.col("n") / 2).alias(rank))


def _rank_correlations(pairs: DataFrame) -> DataFrame:
    """Correlation of mean ranks per feature, from distinct pairs with their counts."""
    ranked = pairs.join(_average_ranks(pairs, "x", "rx"), ["feature", "x"]).join(_average_ranks(pairs, "y", "ry"), ["feature", "y"])
    ranked = materialize(ranked.select("feature", "n", "rx", "ry"))
    n, rx, ry = F.col("n"), F.col("rx"), F.col("ry")
    means = ranked.groupBy("feature").agg((F.sum(n * rx) / F.sum(n)).alias("mx"), (F.sum(n * ry) / F.sum(n)).alias("my"))
    dx, dy = rx - F.col("mx"), ry - F.col("my")
    sums = ranked.join(F.broadcast(means), "feature").groupBy("feature").agg(
        F.sum(n * dx * dy).alias("xy"), F.sum(n * dx * dx).alias("xx"), F.sum(n * dy * dy).alias("yy")
    )
    return sums.select("feature", F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy")).alias("rank_correlation"))


def success_factors(features: DataFrame, factors=FACTORS, target: str = "success_metric") -> DataFrame:
    """Per feature, its correlation with the score, a 95% interval, and the correlation of ranks.

    A row counts for a feature if both values are finite.  With fewer than
    four such rows or a constant column only their number is given.
    """
    both = features.select(*[F.col(c).cast("double").alias(c) for c in dict.fromkeys((*factors, target))])
    points = both.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x"), F.col(target).alias("y")) for c in factors])))
    points = points.where(is_finite("x") & is_finite("y"))
    pairs = materialize(points.groupBy("feature", "x", "y").agg(F.count("*").alias("n")))
    moments = points.groupBy("feature").agg(F.count("*").alias("pairs"), pearson("x", "y").alias("r"))
    known = F.when((F.col("pairs") > 3) & F.col("r").isNotNull(), F.least(F.greatest("r", F.lit(-1.0)), F.lit(1.0)))
    names = features.sparkSession.createDataFrame([(c,) for c in factors], "feature string")
    rows = F.broadcast(names).join(moments, "feature", "left").join(_rank_correlations(pairs), "feature", "left")
    rows = rows.select("feature", F.coalesce("pairs", F.lit(0)).alias("pairs"), known.alias("correlation"), "rank_correlation")

    r = F.col("correlation")
    width = NORMAL_975 / F.sqrt(F.greatest(F.col("pairs") - 3, F.lit(1)))
    low, high = (F.when(F.abs(r) == 1, r).otherwise(F.tanh(F.atanh(r) + sign * width)) for sign in (-1, 1))
    rows = rows.withColumns({"low": low, "high": high})
    significant = (F.col("low") > 0) | (F.col("high") < 0)
    return rows.select("feature", "pairs", "correlation", "low", "high", significant.alias("significant"), F.when(r.isNotNull(), F.col("rank_correlation")).alias("rank_correlation"))


def price_against_peers(listings: DataFrame) -> DataFrame:
    """Each paid game's price beside those of all games with the same set of genres.

    Distinct prices are counted per genre set first, so the medians and
    shares of a set with very many games come from few rows.
    """
    genre_set = F.array_join(tag_set("genres"), ";")
    priced = listings.where((F.col("price") > 0) & is_finite("price")).select("app_id", genre_set.alias("genre_set"), "price")
    priced = materialize(priced.where("genre_set != ''"))
    counts = priced.groupBy("genre_set", "price").agg(F.count("*").alias("n"))
    peers = Window.partitionBy("genre_set")
    below = F.coalesce(F.sum("n").over(peers.orderBy("price").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.withColumns({"below": below, "peers": F.sum("n").over(peers)})

    def at(place: Column) -> Column:
        """The price at a 1-based place in the order of all peers' prices."""
        return F.max(F.when((F.col("below") < place) & (place <= F.col("below") + F.col("n")), F.col("price"))).over(peers)

    middle = [F.floor((F.col("peers") + more) / 2) for more in (1, 2)]
    median = (at(middle[0]) + at(middle[1])) / 2
    prices = counts.select("genre_set", "price", "peers", median.alias("median_price"), (F.col("below") / F.col("peers")).alias("cheaper_share"))
    return priced.join(prices, ["genre_set", "price"]).select("app_id", "genre_set", "price", "peers", "median_price", "cheaper_share")
