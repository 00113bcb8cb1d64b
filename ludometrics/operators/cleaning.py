"""Cleaning of raw catalog exports.

Order matters: whole-row duplicates are removed on the raw values first, so
two rows that differ only in padding both survive; only then are ids and
names checked and values stripped and typed.  The same distinct-row count
drives the quarantine of dropped rows, so that kept plus dropped rows add up
to the raw row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, parse_float, parse_whole
from ..sources.tables import RAW_TEXT_COLUMNS

RAW_COLUMNS = RAW_TEXT_COLUMNS + ("ingested_at",)
MEASURES = ("positive_ratings", "negative_ratings", "average_playtime", "median_playtime", "price")
WHOLE_MEASURES = ("achievements",)
TEXT_COLUMNS = (
    "name", "release_date", "developer", "publisher", "platforms", "required_age",
    "categories", "genres", "user_tags", "owners",
)
CLEAN_COLUMNS = (
    "app_id", "name", "release_date", "developer", "publisher", "platforms",
    "required_age", "categories", "genres", "user_tags", "achievements",
    "positive_ratings", "negative_ratings", "average_playtime", "median_playtime",
    "owners", "price", "ingested_at",
)


def fingerprint(cols) -> Column:
    """A hash of all raw values; times count in microseconds, whatever the session's time zone."""
    values = [F.unix_micros(c).alias(c) if c == "ingested_at" else F.col(c) for c in cols]
    return F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)


def app_id(col: Column | str = "appid") -> Column:
    """The id as a 64-bit integer; null when blank or not a whole number."""
    return parse_whole(col, underscores=False)


def keep_row(id_col: str = "appid", name_col: str = "name") -> Column:
    """A raw row is kept when its id reads as a whole number and it has a name."""
    return app_id(id_col).isNotNull() & F.col(name_col).isNotNull()


def drop_reason(id_col: str = "appid", name_col: str = "name") -> Column:
    """Why a raw row is not kept: 'missing_id', 'missing_name', or null."""
    return (
        F.when(app_id(id_col).isNull(), "missing_id")
        .when(F.col(name_col).isNull(), "missing_name")
    )


# Words of 64 bits in the bitmap that marks repeated rows: bounds what is broadcast, whatever the size of the input.
REPEAT_WORDS = 1 << 20


def _with_numbers(rows: DataFrame, extra: dict | None = None) -> DataFrame:
    """Add ``numbers__<column>`` for the id, the measures and ``extra``, parsed once per row.

    ``inline`` keeps them computed: later filters and columns refer to the
    values and don't repeat the parsing.
    """
    exprs = {"app_id": app_id("appid")}
    exprs.update({c: parse_whole(c, underscores=False) for c in WHOLE_MEASURES})
    exprs.update({c: parse_float(c, underscores=False) for c in MEASURES})
    exprs.update(extra or {})
    return rows.select("*", F.inline(F.array(F.struct(*[v.alias(f"numbers__{c}") for c, v in exprs.items()]))))


def type_columns(df: DataFrame, extra: dict | None = None, text=TEXT_COLUMNS) -> DataFrame:
    """Strip and type raw text columns into the cleaned schema, with the text columns ``text`` and ``extra`` numbers."""
    text = [c for c in TEXT_COLUMNS if c in text]
    values = {c: F.get("texts", i) for i, c in enumerate(text)} | {"ingested_at": F.col("ingested_at")}
    kept = [c for c in CLEAN_COLUMNS if c in text or c not in TEXT_COLUMNS]
    # One expression for all texts keeps the generated code short enough for the JVM to compile.
    stripped = F.transform(F.array(*text), blank_to_null) if text else F.lit(None)
    typed = _with_numbers(df, extra).withColumn("texts", stripped)
    return typed.select(*[values.get(c, F.col(f"numbers__{c}")).alias(c) for c in (*kept, *(extra or {}))])


def with_repeated(rows: DataFrame) -> DataFrame:
    """Add ``repeated``, which is false only where no other row has the same values.

    Rows are counted by a hash, and the hashes of several rows are marked in
    a bitmap, which is broadcast.  A row that shares its bit by chance is
    marked too.
    """
    row_hash = F.xxhash64(*rows.columns)
    several = rows.select(row_hash.alias("row_hash")).groupBy("row_hash").count().where("count > 1")

    def word(value: Column) -> Column:
        return value.bitwiseAND(F.lit(REPEAT_WORDS - 1))

    def bit(value: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(value, 58).cast("int"))

    bitmap = several.groupBy(word(F.col("row_hash")).alias("word")).agg(F.bit_or(bit(F.col("row_hash"))).alias("bits"))
    marked = rows.withColumn("row_hash", row_hash).withColumn("word", word(F.col("row_hash")))
    marked = marked.join(F.broadcast(bitmap), "word", "left")
    repeated = F.coalesce(F.col("bits").bitwiseAND(bit(F.col("row_hash"))) != 0, F.lit(False))
    return marked.select(*rows.columns, repeated.alias("repeated"))


def distinct_raw_rows(raw: DataFrame) -> DataFrame:
    """Each distinct raw row once, with ``copies`` = how often it occurs.

    Rows are compared by all raw values.  Only those that may be repeated are
    shuffled and grouped; in most exports these are few.
    """
    marked = with_repeated(raw.select(*RAW_COLUMNS))
    single = marked.where(~F.col("repeated")).select(*RAW_COLUMNS, F.lit(1).cast("bigint").alias("copies"))
    return single.union(marked.where("repeated").groupBy(*RAW_COLUMNS).agg(F.count("*").alias("copies")))


def clean_catalog(raw: DataFrame, extra: dict | None = None, text=None) -> DataFrame:
    """Typed, cleaned catalog: one row per distinct raw row with an id and a name.

    Deduplication compares every raw column.  ``text`` names the text columns
    that the caller needs (all by default); the others stay out of the
    result.  ``extra`` adds numeric columns computed from the raw row (for
    example a value parsed from text), appended after the cleaned columns.
    """
    if text is None:
        return type_columns(distinct_raw_rows(raw).filter(keep_row()), extra)
    marked = with_repeated(raw.select(*RAW_COLUMNS)).filter(keep_row())
    single = type_columns(marked.where(~F.col("repeated")), extra, text)
    # A SHA-256 hash stands for the values that the caller doesn't need.
    several = type_columns(marked.where("repeated"), {**(extra or {}), "row_hash": fingerprint(RAW_COLUMNS)}, text)
    keys = [c for c in single.columns if c in TEXT_COLUMNS or c == "ingested_at"]
    distinct = several.groupBy("row_hash", *keys).agg(*[F.first(c).alias(c) for c in single.columns if c not in keys])
    return single.unionByName(distinct.drop("row_hash"))


def quarantine(distinct_rows: DataFrame) -> DataFrame:
    """Distinct raw rows that lose copies in cleaning, with all raw columns.

    ``reason`` is 'missing_id', 'missing_name' or 'duplicate'; ``dropped`` is
    every copy for the first two, all but one for duplicates.
    """
    reason = F.coalesce(drop_reason(), F.lit("duplicate"))
    dropped = F.when(reason == "duplicate", F.col("copies") - 1).otherwise(F.col("copies"))
    return (
        distinct_rows.filter(drop_reason().isNotNull() | (F.col("copies") > 1))
        .select(*RAW_COLUMNS, reason.alias("reason"), dropped.cast("bigint").alias("dropped"))
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Quarantined raw rows with the reason and the number of copies dropped."""
    return quarantine(distinct_raw_rows(raw))


def clean_from_distinct(distinct_rows: DataFrame) -> DataFrame:
    """The cleaned catalog from :func:`distinct_raw_rows` output."""
    return type_columns(distinct_rows.filter(keep_row()))


def latest_listings(clean: DataFrame) -> DataFrame:
    """The row of each app id with the latest ``ingested_at``, taken whole.

    Rows that share it are compared by their columns in order, and the
    larger wins, so the order of the input never matters.  Copies of a row
    are harmless.  A later export is merged by passing the earlier result
    together with its cleaned rows.
    """
    rest = [c for c in CLEAN_COLUMNS if c not in ("app_id", "ingested_at")]
    latest = clean.groupBy("app_id").agg(F.max(F.struct("ingested_at", *rest)).alias("row"))
    return latest.select("app_id", "row.*").select(*CLEAN_COLUMNS)


def listing_versions(typed: DataFrame) -> DataFrame:
    """Each app's listing over time: one row per run of equal rows, with the time it was valid.

    Rows of an app with the same ``ingested_at`` count as the one that
    :func:`latest_listings` prefers.  Rows are compared whole, so null equals
    null and NaN equals NaN, and values that return later start a new
    version.  Copies of a row are harmless.
    """
    rest = [c for c in CLEAN_COLUMNS if c not in ("app_id", "ingested_at")]
    rows = typed.groupBy("app_id", "ingested_at").agg(F.max(F.struct(*rest)).alias("row"))
    by_time = Window.partitionBy("app_id").orderBy("ingested_at")
    starts = rows.withColumn("is_start", ~F.col("row").eqNullSafe(F.lag("row").over(by_time))).where("is_start")
    return starts.select(
        "app_id",
        F.row_number().over(by_time).cast("bigint").alias("version"),
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(by_time).alias("valid_to"),
        "row.*",
    )


def profile(raw: DataFrame) -> DataFrame:
    """Per text column of a raw export: gaps, padding, exact distinct values, and values that cleaning loses.

    One scan turns each value into a column number, a 128-bit hash and what
    is wrong with it; these are counted before the shuffle, and no text is
    shuffled.
    """
    wholes, floats = (
        [i for i, c in enumerate(RAW_TEXT_COLUMNS) if c in group] for group in (("appid", *WHOLE_MEASURES), MEASURES)
    )
    cells = raw.select(F.posexplode(F.array(*RAW_TEXT_COLUMNS)).alias("number", "value"))
    number, text, stripped = F.col("number"), F.col("value"), blank_to_null("value")
    unread = F.when(number.isin(wholes), parse_whole(text, underscores=False).isNull())
    unread = unread.when(number.isin(floats), parse_float(text, underscores=False).isNull()).otherwise(False)
    values = cells.select(
        "number",
        F.when(text.isNotNull(), F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text))).alias("hash"),
        stripped.isNull().alias("blank"),
        (stripped != text).alias("padded"),
        (stripped.isNotNull() & unread).alias("lost"),
    )
    distinct = values.groupBy(*values.columns).agg(F.count("*").alias("n"))

    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")))

    known = F.col("hash").isNotNull()
    counts = distinct.groupBy("number").agg(
        F.sum("n").alias("row_count"),
        rows(~known).alias("nulls"),
        rows(known & F.col("blank")).alias("blanks"),
        rows(F.col("padded")).alias("padded"),
        F.count_if(known).alias("distinct_values"),
        rows(F.col("lost")).alias("lost_values"),
    )
    names = raw.sparkSession.createDataFrame(list(enumerate(RAW_TEXT_COLUMNS)), "number int, column_name string")
    return F.broadcast(names).join(counts, "number", "left").na.fill(0).drop("number")


def relisted_apps(clean: DataFrame) -> DataFrame:
    """App ids that keep two or more rows after cleaning.

    Aggregates in two steps, first per (app_id, name), so that one app id
    with very many rows is combined map-side instead of in one task.
    """
    per_name = clean.groupBy("app_id", "name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
    )
    return (
        per_name.groupBy("app_id")
        .agg(
            F.sum("n").alias("rows"),
            F.count("name").alias("distinct_names"),
            F.min("first_at").alias("first_ingested_at"),
            F.max("last_at").alias("last_ingested_at"),
        )
        .filter(F.col("rows") >= 2)
        .select(
            "app_id",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("distinct_names").cast("bigint").alias("distinct_names"),
            "first_ingested_at",
            "last_ingested_at",
        )
    )
