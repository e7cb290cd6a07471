"""Exact rounding and integer parsing.

Averages are reported rounded half away from zero. Rounding a floating
mean can flip a value that lies just below a half, so means are computed
from exact integer sums: a mean of n values with integer sum S, rounded
to an integer, is sign(S) * ((2|S| + n) div 2n). Figures with one decimal
(scores) are summed in tenths, which are exact integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits, with surrounding Unicode white space.
INTEGER_TEXT = r"(?U)^\s*[+-]?[0-9]+\s*$"


def _rounded_ratio(total: Column, n: Column) -> Column:
    t = total.cast("decimal(38,0)")
    k = n.cast("decimal(38,0)")
    q = F.call_function("div", F.abs(t) * 2 + k, F.when(k > 0, k * 2))
    return F.when(k > 0, F.signum(t) * q)


def scaled_sum(c: Column, places: int) -> Column:
    """Sum of a column in units of 10^-places, as an exact integer."""
    if places == 0:
        return F.sum(c.cast("decimal(38,0)"))
    return F.sum(F.round(c * (10 ** places)).cast("decimal(38,0)"))


def rounded_mean(total: Column, n: Column, places: int) -> Column:
    """Mean from an exact scaled sum and a count, rounded, as a double."""
    return (_rounded_ratio(total, n) / (10 ** places)).cast("double")


def mean_rounded(c: Column, places: int) -> Column:
    """Aggregate: exact mean of c rounded half away from zero, as double.

    NULL values are skipped, as with avg; NULL on an empty input.
    """
    return rounded_mean(scaled_sum(c, places), F.count(c), places)


def parse_integer_text(c: Column) -> tuple[Column, Column]:
    """(is_integer_text, value) for text of sign and digits within white space.

    The value is NULL when the text is not an integer or overflows a long.
    """
    ok = c.rlike(INTEGER_TEXT)
    return ok, F.when(ok, F.regexp_replace(c, r"(?U)\s+", "").try_cast("long"))
