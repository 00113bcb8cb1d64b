"""Text normalisation and number parsing as column expressions.

Raw exports hold every value as text.  These helpers strip white space the
way Python's ``str.strip()`` does and read numbers the way Python's
``float()`` and ``int()`` do, so that results do not depend on Spark's more
lenient casts (which accept ``'1d'``) or on ANSI-mode cast failures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space: tab, line feed,
# vertical tab, form feed, carriage return, the four information separators
# U+001C-U+001F, space, next line U+0085, no-break space U+00A0, ogham space
# mark U+1680, the spaces U+2000-U+200A, line and paragraph separators
# U+2028 and U+2029, narrow no-break space U+202F, medium mathematical space
# U+205F and ideographic space U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Python float() syntax: optional sign, digits with single underscores
# between them, optional fraction and exponent, or nan / inf / infinity in
# any case.
_DECIMAL = r"(\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)([eE][+-]?\d(_?\d)*)?"
FLOAT_PATTERN = r"^[+-]?(" + _DECIMAL + r"|(?i:nan|inf|infinity))$"
# Python int() syntax for whole numbers.
WHOLE_PATTERN = r"^[+-]?\d(_?\d)*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _has_clean_ends(col: Column) -> Column:
    """Whether text begins and ends with a visible ASCII character, so that there is nothing to strip."""
    return col.between("!", "~") & F.substring(col, -1, 1).between("!", "~")


def strip_whitespace(col: Column | str) -> Column:
    """Remove surrounding white space (every Unicode space, tabs included).

    Trimming compares each end with all white space, so text that needs none
    is told by its first and last character.
    """
    c = _c(col)
    return F.when(_has_clean_ends(c), c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def blank_to_null(col: Column | str) -> Column:
    """Strip the value and turn an empty result into null."""
    c = _c(col)
    s = F.btrim(c, F.lit(WHITESPACE))
    return F.when(_has_clean_ends(c), c).when(s != F.lit(""), s)


def parse_float(col: Column | str, underscores: bool = True) -> Column:
    """Read text as Python's float() would; anything else gives null.

    Surrounding white space is allowed, as are underscores between digits,
    exponents, and nan / inf / infinity in any case.  Values beyond the
    double range become infinity.  Text made only of digits, signs, points
    and exponent marks takes a fast path: on that alphabet Spark's cast and
    Python agree.  Other text is stripped and checked against Python's syntax
    first; of that, the cast fails to read only a signed 'nan'.
    ``underscores=False`` gives null for digits grouped by underscores.
    """
    c = _c(col)
    plain = F.translate(c, "0123456789.eE+-", "") == F.lit("")
    s = F.btrim(c, F.lit(WHITESPACE))
    syntax = s.rlike(FLOAT_PATTERN)
    digits = F.replace(s, F.lit("_"), F.lit("")) if underscores else s
    if not underscores:
        syntax = syntax & ~c.contains("_")
    checked = F.when(syntax, F.coalesce(digits.try_cast("double"), F.lit(float("nan"))))
    return F.when(plain, c.try_cast("double")).otherwise(checked)


def parse_whole(col: Column | str, underscores: bool = True) -> Column:
    """Read text as a whole number (64-bit); anything else gives null.

    Digits with an optional sign take a fast path through Spark's cast;
    other text is stripped and checked against the full syntax first, which
    includes digits grouped by underscores, as Python's int() accepts.
    ``underscores=False`` gives null for them.
    """
    c = _c(col)
    plain = F.translate(c, "0123456789+-", "") == F.lit("")
    s = F.btrim(c, F.lit(WHITESPACE))
    syntax = s.rlike(WHOLE_PATTERN)
    digits = F.replace(s, F.lit("_"), F.lit("")) if underscores else s
    checked = F.when(syntax, digits.try_cast("bigint"))
    return F.when(plain, c.try_cast("bigint")).otherwise(checked)


def split_tokens(col: Column | str, sep: str = ";") -> Column:
    """Split a multi-valued text column on a literal separator, keeping empty tokens."""
    import re

    return F.split(_c(col), re.escape(sep), -1)
