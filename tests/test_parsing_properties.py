"""Property test: text numbers are read exactly as Python's float() and int() read them."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from ludometrics.functions.text import parse_float, parse_whole, strip_whitespace

PIECES = st.sampled_from(
    ["0", "1", "7", "42", "_", ".", "e", "E", "+", "-", "nan", "inf", "Infinity", " ", "\t", "　", "d", "x", ","]
)
TEXT = st.lists(PIECES, min_size=0, max_size=6).map("".join)


def py_float(v):
    try:
        return float(v)
    except ValueError:
        return None


def py_int(v):
    try:
        return int(v)
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=300, max_size=300))
def test_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v", parse_float("v").alias("f"), parse_whole("v").alias("w"), strip_whitespace("v").alias("s")
    ).collect()
    for r in rows:
        v = r["v"]
        exp = py_float(v)
        if exp is None:
            assert r["f"] is None, v
        elif math.isnan(exp):
            assert math.isnan(r["f"]), v
        else:
            assert r["f"] == exp, v
        assert r["w"] == py_int(v), v
        assert r["s"] == v.strip(), v
