"""Numeric aggregates and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pearson(x: Column | str, y: Column | str) -> Column:
    """Population Pearson correlation as one aggregate expression.

    Uses Spark's numerically stable co-moments.  Null when there are no rows
    or either side has zero variance; NaN when any value is NaN or infinite,
    even if the other side has zero variance.
    """
    x, y = _c(x), _c(y)
    sx, sy = F.stddev_pop(x), F.stddev_pop(y)
    broken = F.isnan(sx) | F.isnan(sy)
    return F.when(broken, F.lit(float("nan"))).when((sx != 0) & (sy != 0), F.try_divide(F.covar_pop(x, y), sx * sy))


def is_finite(col: Column | str) -> Column:
    c = _c(col)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def python_fixed(col: Column | str, digits: int = 2) -> Column:
    """Text of a double as Python's '%.<digits>f' prints it.

    Correctly rounded from the binary value (half-even on exact ties), no
    digit grouping, '-0.00' kept, and 'nan', 'inf', '-inf' for non-finite
    values.
    """
    c = _c(col)
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return (
        F.when(F.isnan(c), F.lit("nan"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.call_function("format_number", c, F.lit(pattern)))
    )


def round_fixed(col: Column | str, digits: int = 2) -> Column:
    """Round a double as Python's '%.<digits>f' does and read it back.

    Negative zero becomes zero; NaN and infinities pass unchanged.
    """
    c = _c(col)
    return F.when(~is_finite(c), c).otherwise(
        python_fixed(c, digits).try_cast("double") + F.lit(0.0)
    )


# Scale at which report means are summed exactly.  Measures carry at most a
# few decimals, so summing them as decimals makes a mean independent of the
# order in which partitions are combined (a double sum is not), which keeps
# two-decimal report values from flipping between runs or engines.
MEAN_SCALE = 6


def as_decimal(col: Column | str) -> Column:
    """The value as DECIMAL(38, 6), or null where that would lose its size or precision."""
    c = _c(col)
    d = c.try_cast(f"decimal(38,{MEAN_SCALE})")
    return F.when(F.abs(d.cast("double") - c) <= F.abs(c) * 1e-12, d)


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-null values, summed as DECIMAL(38, 6).

    The decimal sum is cast to double and divided by the count.  If any value
    has no exact decimal form (NaN, infinite, very large or very small), or
    the sum gets too large, the result is the plain double mean.
    """
    c = _c(col)
    d = as_decimal(c)
    exact = F.try_sum(d).cast("double") / F.count(c)
    return F.when(F.count(d) < F.count(c), F.avg(c)).otherwise(F.coalesce(exact, F.avg(c)))


def mean_parts(col: str, tag: str) -> list:
    """Mergeable parts of a report mean: exact decimal sum, double sum, count, count without exact decimal."""
    c = F.col(col)
    d = as_decimal(c)
    return [
        F.try_sum(d).alias(f"dec_{tag}"),
        F.sum(c).alias(f"dbl_{tag}"),
        F.count(c).alias(f"n_{tag}"),
        (F.count(c) - F.when(F.try_sum(d).isNotNull(), F.count(d)).otherwise(0)).alias(f"bad_{tag}"),
    ]


def merged_parts(tag: str) -> list:
    """The parts of :func:`mean_parts` for several groups together; a decimal sum that gets too large counts as none."""
    total = F.try_sum(f"dec_{tag}")
    return [
        total.alias(f"dec_{tag}"),
        F.sum(f"dbl_{tag}").alias(f"dbl_{tag}"),
        F.sum(f"n_{tag}").alias(f"n_{tag}"),
        F.when(total.isNotNull(), F.sum(f"bad_{tag}")).otherwise(F.sum(f"n_{tag}")).alias(f"bad_{tag}"),
    ]


def merged_mean(tag: str):
    """Mean from summed parts; equals :func:`exact_mean` over all rows at once, null without values."""
    n = F.nullif(F.sum(f"n_{tag}"), F.lit(0))
    return F.when(F.sum(f"bad_{tag}") > 0, F.sum(f"dbl_{tag}") / n).otherwise(
        F.coalesce(F.try_sum(f"dec_{tag}").cast("double"), F.sum(f"dbl_{tag}")) / n
    )
