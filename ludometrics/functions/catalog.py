"""Catalog feature expressions: price bucketings, ratings, owners, score.

Three price bucketings coexist on purpose, because the stored tier, the
exploration tier and the price range disagree at the bounds and below zero:

=========  =====================  ==================  ===============
price      price_tier             eda_price_tier      price_range
=========  =====================  ==================  ===============
0          Free                   Free                <10
(0, 10]    Low                    Low                 <10 (10: 10-30)
(10, 30]   Medium                 Medium              10-30 (30: 30+)
< 0        High                   Low                 <10
null, NaN  High                   High                30+
=========  =====================  ==================  ===============

Spark orders NaN above every number, so NaN lands in the top bucket of each.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WHITESPACE, split_tokens, strip_whitespace

# Default success-score weights: positive ratings, average playtime, owners.
SUCCESS_WEIGHTS = (0.5, 0.3, 0.2)
# Price bounds shared by the three bucketings.
PRICE_BOUNDS = (10.0, 30.0)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def price_tier(price: Column | str = "price", bounds=PRICE_BOUNDS) -> Column:
    """Stored tier: Free at 0, Low in (0, lo], Medium in (lo, hi], else High."""
    p, (lo, hi) = _c(price), bounds
    return (
        F.when(p == 0, "Free")
        .when((p > 0) & (p <= lo), "Low")
        .when((p > lo) & (p <= hi), "Medium")
        .otherwise("High")
    )


def eda_price_tier(price: Column | str = "price", bounds=PRICE_BOUNDS) -> Column:
    """Exploration tier: as price_tier, except that negative prices are Low."""
    p, (lo, hi) = _c(price), bounds
    return (
        F.when(p == 0, "Free")
        .when(p <= lo, "Low")
        .when((p > lo) & (p <= hi), "Medium")
        .otherwise("High")
    )


def price_range(price: Column | str = "price", bounds=PRICE_BOUNDS) -> Column:
    """Price range: '<lo', 'lo-hi' for [lo, hi), else 'hi+' (null and NaN too)."""
    p, (lo, hi) = _c(price), bounds
    lo_s, hi_s = f"{lo:g}", f"{hi:g}"
    return (
        F.when(p < lo, f"<{lo_s}")
        .when((p >= lo) & (p < hi), f"{lo_s}-{hi_s}")
        .otherwise(f"{hi_s}+")
    )


def is_free(price: Column | str = "price") -> Column:
    """Class label: 1 when the price is 0, else 0 (null gives 0)."""
    return F.when(_c(price) == 0, 1).otherwise(0).cast("int")


def total_ratings(pos: Column | str = "positive_ratings", neg: Column | str = "negative_ratings") -> Column:
    return _c(pos) + _c(neg)


def sentiment_score(pos: Column | str = "positive_ratings", neg: Column | str = "negative_ratings") -> Column:
    """Share of positive ratings when the total is above zero, else null."""
    total = total_ratings(pos, neg)
    return F.when(total > 0, F.try_divide(_c(pos), total))


def has_achievements(col: Column | str = "achievements") -> Column:
    return F.when(_c(col) > 0, 1).otherwise(0).cast("int")


def _ws_class() -> str:
    return "[" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "]"


# First two '-'-separated parts of an owner range (commas already removed),
# each a whole number with optional '+' and surrounding white space; any
# further parts are ignored.
_RANGE_PATTERN = (
    "^{ws}*\\+?(\\d(?:_?\\d)*){ws}*-{ws}*\\+?(\\d(?:_?\\d)*){ws}*(?:-[\\s\\S]*)?$"
)


def range_midpoint(col: Column | str = "owners") -> Column:
    """Floored midpoint of an owner range such as '20,000-50,000'.

    Splits on '-', removes commas, and needs the first two parts to be whole
    numbers (surrounding white space ignored); further parts are ignored.
    Fewer than two parts, any failure or null gives 0.  Two plain digit parts
    are cast directly; other text (signs, digit-grouping underscores, exotic
    spaces, further parts) goes through one pattern match.
    """
    text = F.replace(_c(col), F.lit(","), F.lit(""))
    pattern = _RANGE_PATTERN.format(ws=_ws_class())

    def matched(i: int) -> Column:
        return F.replace(F.regexp_extract(text, pattern, i), F.lit("_"), F.lit("")).try_cast("bigint")

    plain = F.try_add(*[F.substring_index(text, "-", i).try_cast("bigint") for i in (1, -1)])
    total = F.when(text.rlike(r"^[0-9]+ *- *[0-9]+\z"), plain).otherwise(F.try_add(matched(1), matched(2)))
    # Both parts are non-negative, so a right shift is the floored halving.
    mid = F.shiftright(total, 1)
    return F.coalesce(mid, F.lit(0).cast("bigint"))


def success_metric(
    pos: Column | str = "positive_ratings",
    playtime: Column | str = "average_playtime",
    owners: Column | str = "owners_numeric",
    weights=SUCCESS_WEIGHTS,
) -> Column:
    """Weighted success score on unscaled inputs; null if any input is null."""
    w1, w2, w3 = (F.lit(float(w)) for w in weights)
    return _c(pos) * w1 + _c(playtime) * w2 + _c(owners).cast("double") * w3


def genre_tokens(col: Column | str = "genres", strip: bool = False) -> Column:
    """Tags of a ';'-joined genre string; empty tokens kept, optionally stripped."""
    tokens = split_tokens(col, ";")
    return F.transform(tokens, strip_whitespace) if strip else tokens
