"""Building blocks of the equivalent SQL that states what several jobs return.

The SQL is plain DuckDB-dialect text over views named after the input
tables (``game_catalog``, ``report_lines``).  Tests run it with DuckDB and
compare its rows with the Spark jobs.
"""

from __future__ import annotations

from ..functions.text import FLOAT_PATTERN, WHITESPACE, WHOLE_PATTERN

# The white-space set of the text helpers as a SQL expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


def py_float(expr: str) -> str:
    """SQL reading text as Python's float() does (null when it does not)."""
    s = strip(expr)
    return (
        f"(CASE WHEN NOT regexp_matches({s}, '{FLOAT_PATTERN}') THEN NULL "
        f"WHEN regexp_matches(lower({s}), '^[+-]?nan$') THEN 'NaN'::DOUBLE "
        f"WHEN regexp_matches(lower({s}), '^-inf(inity)?$') THEN '-Infinity'::DOUBLE "
        f"WHEN regexp_matches(lower({s}), '^\\+?inf(inity)?$') THEN 'Infinity'::DOUBLE "
        f"ELSE TRY_CAST(replace({s}, '_', '') AS DOUBLE) END)"
    )


def whole(expr: str) -> str:
    s = strip(expr)
    return f"(CASE WHEN regexp_matches({s}, '{WHOLE_PATTERN}') THEN TRY_CAST(replace({s}, '_', '') AS BIGINT) END)"


def blank_null(expr: str) -> str:
    return f"NULLIF({strip(expr)}, '')"


def _owner_part(i: int) -> str:
    s = strip(f"replace((string_split(owners, '-'))[{i}], ',', '')")
    return f"(CASE WHEN regexp_matches({s}, '^\\+?\\d(_?\\d)*$') THEN TRY_CAST(replace({s}, '_', '') AS BIGINT) END)"


_TEXT = ("release_date", "developer", "publisher", "platforms", "required_age", "categories", "genres", "user_tags", "owners")
_MEASURES = ("positive_ratings", "negative_ratings", "average_playtime", "median_playtime", "price")

CLEAN_CTE = f"""
clean AS (
  SELECT {whole('appid')} AS app_id,
         {blank_null('name')} AS name,
         {', '.join(f"{blank_null(c)} AS {c}" for c in _TEXT if c not in ('owners',))},
         {whole('achievements')} AS achievements,
         {', '.join(f"{py_float(c)} AS {c}" for c in _MEASURES if c != 'price')},
         {blank_null('owners')} AS owners,
         {py_float('price')} AS price,
         ingested_at
  FROM (SELECT DISTINCT * FROM game_catalog) d
  WHERE {whole('appid')} IS NOT NULL AND name IS NOT NULL
)"""

FEATURES_CTE = f"""
features AS (
  SELECT app_id, name, genres, achievements, positive_ratings, negative_ratings, average_playtime, owners, price,
         CASE WHEN price = 0 THEN 'Free' WHEN price > 0 AND price <= 10 THEN 'Low'
              WHEN price > 10 AND price <= 30 THEN 'Medium' ELSE 'High' END AS price_tier,
         positive_ratings + negative_ratings AS total_ratings,
         CASE WHEN positive_ratings + negative_ratings > 0
              THEN positive_ratings / (positive_ratings + negative_ratings) END AS sentiment_score,
         CASE WHEN achievements > 0 THEN 1 ELSE 0 END AS has_achievements,
         owners_numeric,
         positive_ratings * 5e-1 + average_playtime * 3e-1 + CAST(owners_numeric AS DOUBLE) * 2e-1 AS success_metric
  FROM (SELECT *, COALESCE((({_owner_part(1)}) + ({_owner_part(2)})) // 2, 0) AS owners_numeric FROM clean) c
)"""

SCORED_CTE = f"""
scored AS (
  SELECT *, positive_ratings * 5e-1 + average_playtime * 3e-1 + CAST(owners_numeric AS DOUBLE) * 2e-1 AS success_metric
  FROM (SELECT *, COALESCE((({_owner_part(1)}) + ({_owner_part(2)})) // 2, 0) AS owners_numeric FROM clean) c
)"""

CATALOG_WITH = "WITH " + CLEAN_CTE.strip() + ",\n" + FEATURES_CTE.strip() + ",\n" + SCORED_CTE.strip() + "\n"

# The order in which rows of one app and time are preferred: larger values first, column by column.
_PREFERRED = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "name", "release_date", "developer", "publisher", "platforms", "required_age", "categories", "genres", "user_tags",
        "achievements", "positive_ratings", "negative_ratings", "average_playtime", "median_playtime", "owners", "price",
    )
)
PER_TIME_CTE = f"""
per_time AS (
  SELECT * EXCLUDE (place) FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id, ingested_at ORDER BY {_PREFERRED}) AS place FROM clean
  ) p WHERE place = 1
)"""
CURRENT_CTE = """
listed AS (
  SELECT * EXCLUDE (place) FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY ingested_at DESC) AS place FROM per_time
  ) p WHERE place = 1
)"""
CURRENT_WITH = CATALOG_WITH + ", " + PER_TIME_CTE.strip() + ", " + CURRENT_CTE.strip() + "\n"


def tag_set(*columns: str) -> str:
    """Distinct stripped tags of ';'-joined columns in byte order."""
    joined = f"concat_ws(';', {', '.join(columns)})"
    stripped = f"list_transform(string_split({joined}, ';'), lambda t: {strip('t')})"
    return f"list_sort(list_distinct(list_filter({stripped}, lambda t: t NOT IN ('', '0'))))"


REPORT_GENRES_SQL = (
    "('Action', 'Adventure', 'Casual', 'Indie', 'Massively Multiplayer', 'Racing', 'RPG', "
    "'Simulation', 'Sports', 'Strategy', 'Early Access', 'Violent', 'Gore')"
)


def round2(expr: str) -> str:
    """Python '%.2f' rounding read back as a double; non-finite values kept."""
    return (
        f"(CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} "
        f"ELSE CAST(printf('%.2f', {expr}) AS DOUBLE) + 0.0 END)"
    )


def pearson(x: str, y: str) -> str:
    fx, fy = (f"CASE WHEN isfinite({c}) THEN {c} END" for c in (x, y))
    return (
        f"(CASE WHEN count(*) FILTER (WHERE NOT isfinite({x}) OR NOT isfinite({y})) > 0 THEN 'NaN'::DOUBLE "
        f"WHEN stddev_pop({fx}) <> 0 AND stddev_pop({fy}) <> 0 "
        f"THEN covar_pop({fx}, {fy}) / (stddev_pop({fx}) * stddev_pop({fy})) END)"
    )


def exact_mean(x: str) -> str:
    """The decimal-summed mean of the report jobs."""
    return (
        f"(CASE WHEN count(*) FILTER (WHERE isnan({x}) OR isinf({x})) > 0 THEN avg({x}) "
        f"ELSE CAST(sum(CAST(CASE WHEN isfinite({x}) THEN {x} END AS DECIMAL(38,6))) AS DOUBLE) / count({x}) END)"
    )
