"""Feature engineering over the cleaned catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import catalog as fc
from ..functions.text import split_tokens
from ..session import materialize

FEATURE_COLUMNS = (
    "app_id", "name", "genres", "achievements", "positive_ratings", "negative_ratings",
    "average_playtime", "owners", "price", "price_tier", "total_ratings",
    "sentiment_score", "has_achievements", "owners_numeric", "success_metric",
)


def owners_midpoint_from_raw():
    """The owner midpoint computed from a raw export row (for :func:`clean_catalog` extras)."""
    return {"owners_numeric": fc.range_midpoint("owners")}


def engineer_features(clean: DataFrame, weights=fc.SUCCESS_WEIGHTS) -> DataFrame:
    """Derive tiers, rating totals, sentiment, flags, owner midpoint and score.

    Projections over the cleaned rows: no shuffle, no Python.  When the
    cleaned rows already carry ``owners_numeric`` (parsed before the
    deduplication shuffle, see :func:`owners_midpoint_from_raw`), it is used
    as is, so every later filter on the score is plain arithmetic.
    """
    owners = F.col("owners_numeric") if "owners_numeric" in clean.columns else fc.range_midpoint("owners")
    typed = clean.select(
        "app_id", "name", "genres", "achievements", "positive_ratings", "negative_ratings",
        "average_playtime", "owners", "price",
        owners.alias("owners_numeric"),
    )
    return typed.select(
        "app_id", "name", "genres", "achievements", "positive_ratings", "negative_ratings",
        "average_playtime", "owners", "price",
        fc.price_tier("price").alias("price_tier"),
        fc.total_ratings().alias("total_ratings"),
        fc.sentiment_score().alias("sentiment_score"),
        fc.has_achievements().alias("has_achievements"),
        "owners_numeric",
        fc.success_metric("positive_ratings", "average_playtime", "owners_numeric", weights).alias("success_metric"),
    )


def drop_vector_columns(df: DataFrame) -> DataFrame:
    """Drop ML vector columns, which text and CSV outputs cannot hold."""
    from pyspark.ml.linalg import VectorUDT

    vectors = [f.name for f in df.schema.fields if isinstance(f.dataType, VectorUDT)]
    return df.drop(*vectors)


def tag_tokens(df: DataFrame, col: str = "genres") -> DataFrame:
    """One row per tag token (unstripped, empty tokens kept); null gives none."""
    return df.select(F.explode(split_tokens(col, ";")).alias("tag"))


def tag_vocabulary(df: DataFrame, col: str = "genres") -> DataFrame:
    """Distinct tags with their occurrence counts (partial aggregation map-side)."""
    return tag_tokens(df, col).groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"))


def approx_vocabulary_size(df: DataFrame, col: str = "genres", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tags, never above the token count."""
    tokens = tag_tokens(df, col)
    est = F.approx_count_distinct("tag", rsd).cast("double")
    return tokens.agg(
        F.least(est, F.count(F.lit(1)).cast("double")).alias("distinct_tags"),
        F.lit(False).alias("exact_tags_known"),
    )


def flag_name(tag_col) -> "F.Column":
    """Indicator column name of a tag: 'is_' and the tag with spaces as '_'."""
    return F.concat(F.lit("is_"), F.replace(tag_col, F.lit(" "), F.lit("_")))


def genre_flag_counts(features: DataFrame, col: str = "genres") -> DataFrame:
    """Rows whose genre string contains each vocabulary tag as a substring.

    A tag has no ';', so it occurs in a genre string exactly when it occurs
    inside one of that string's tokens, and tokens are vocabulary entries
    themselves.  The containment pairs are therefore found among vocabulary
    entries only, by enumerating each entry's substrings of the lengths
    that vocabulary tags have and joining them to the vocabulary on
    equality.  Rows are first reduced to distinct genre strings with counts,
    so no step grows with rows times tags and nothing is collected.  These
    strings are kept, so the features are computed once.
    """
    rows = features.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("g")).agg(
        F.count(F.lit(1)).alias("n")
    )
    rows = materialize(rows)
    vocab = tag_vocabulary(rows, "g").select("tag")
    lengths = vocab.select(F.length("tag").alias("len")).distinct()
    # Each vocabulary entry paired with every tag length it can hold (an
    # equi-join, so Spark decides on its own whether to broadcast).
    token_lengths = (
        vocab.select(F.col("tag").alias("token"), F.length("tag").alias("tlen"))
        .select("token", "tlen", F.explode(F.sequence(F.lit(0), F.col("tlen"))).alias("len"))
        .join(lengths, "len")
    )
    subs = token_lengths.select(
        "token",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.col("tlen") - F.col("len") + 1),
                lambda i: F.substring(F.col("token"), i, F.col("len")),
            )
        ).alias("sub"),
    ).distinct()
    contains = subs.join(vocab.select(F.col("tag").alias("sub")), "sub").select("token", F.col("sub").alias("tag"))
    # Tokens of each distinct genre string, then the tags they contain.
    g_tokens = rows.select("g", "n", F.explode(F.array_distinct(split_tokens("g", ";"))).alias("token"))
    g_tags = g_tokens.join(contains, "token").select("g", "n", "tag").distinct()
    counts = g_tags.groupBy("tag").agg(F.sum("n").alias("rows_flagged"))
    return (
        vocab.select("tag")
        .join(counts, "tag", "left")
        .select(
            "tag",
            flag_name(F.col("tag")).alias("flag_name"),
            F.coalesce(F.col("rows_flagged"), F.lit(0)).cast("bigint").alias("rows_flagged"),
        )
    )


def flag_columns(vocabulary: list[str]) -> list[tuple[str, str]]:
    """(tag, column name) pairs for indicator columns, in sorted tag order.

    Names compare case-insensitively in Spark, so names that collide get a
    numeric suffix instead of overwriting each other.
    """
    seen: dict[str, int] = {}
    out = []
    for tag in sorted(vocabulary):
        base = "is_" + tag.replace(" ", "_")
        key = base.lower()
        if key in seen:
            seen[key] += 1
            name = f"{base}__{seen[key]}"
        else:
            seen[key] = 1
            name = base
        out.append((tag, name))
    return out


def with_genre_flags(features: DataFrame, col: str = "genres") -> DataFrame:
    """The feature table with one 0/1 column per tag, set by substring match.

    The schema depends on the data, so the vocabulary is collected: one name
    for each column of the result.
    """
    tags = [r["tag"] for r in tag_vocabulary(features, col).select("tag").collect()]
    g = F.col(col)
    flags = [
        F.when(g.contains(F.lit(tag)), 1).otherwise(0).cast("int").alias(name)
        for tag, name in flag_columns(tags)
    ]
    return features.select(*features.columns, *flags)


def scaled_price(features: DataFrame) -> DataFrame:
    """Min-max scaling of price (null counted as 0) to [0, 1], per distinct price.

    Bounds ignore NaN; a constant price scales to 0.5.  Rows are first grouped
    by price, then the two bounds (one scalar pair) are computed from the
    groups.
    """
    p = F.coalesce(F.col("price"), F.lit(0.0))
    groups = materialize(features.groupBy(p.alias("price")).agg(F.count(F.lit(1)).alias("games")))
    b = groups.filter(~F.isnan("price")).agg(F.min("price").alias("lo"), F.max("price").alias("hi")).first()
    lo, hi = (b["lo"], b["hi"]) if b is not None else (None, None)
    if lo is None:
        scaled = F.when(F.isnan("price"), F.col("price"))
    elif hi == lo:
        scaled = F.when(F.isnan("price"), F.col("price")).otherwise(F.lit(0.5))
    else:
        scaled = (F.col("price") - F.lit(lo)) / F.lit(hi - lo)
    return groups.select("price", scaled.alias("price_scaled"), F.col("games").cast("bigint"))


def owners_midpoints(features: DataFrame) -> DataFrame:
    """Owner midpoint per distinct owners text, with the number of games."""
    return features.groupBy("owners", "owners_numeric").agg(
        F.count(F.lit(1)).cast("bigint").alias("games")
    )


def price_buckets(features: DataFrame) -> DataFrame:
    """The three price bucketings and the free label per distinct price."""
    grouped = features.groupBy("price").agg(F.count(F.lit(1)).cast("bigint").alias("games"))
    return grouped.select(
        "price",
        fc.price_tier("price").alias("price_tier"),
        fc.eda_price_tier("price").alias("eda_tier"),
        fc.price_range("price").alias("price_range"),
        fc.is_free("price").alias("is_free"),
        "games",
    )
