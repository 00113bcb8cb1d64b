"""Comparison of Spark job results with equivalent SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("game_catalog", "report_lines", "result_docs", "ingest_log")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _key(v):
    """Sort key tolerant to last-digit differences of floats."""
    if isinstance(v, float):
        if math.isnan(v):
            return (2, 0.0)
        return (1, float(f"{v:.6g}"))
    if isinstance(v, dict):
        return (3, repr(sorted((k, _key(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return (3, repr([_key(x) for x in v]))
    if v is None:
        return (0, "")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return (4, repr(v))


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k], rel) for k in a)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if hasattr(a, "tzinfo") and getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    return a == b


def sorted_rows(rows) -> list:
    return sorted((tuple(r) for r in rows), key=lambda r: [_key(v) for v in r])


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> None:
    cols, expected = duck_rows(sql, data_dir)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = sorted_rows(spark_df.collect())
    want = sorted_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if not _same(g, w, rel)]
    assert not diffs, diffs[:5]
