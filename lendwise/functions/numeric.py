"""Exact rounding of ratios, as the lender's reports print them.

Reports round a ratio of two exact numbers half away from zero to two places. Dividing in
floating point (or in Spark's decimal division, which rounds at six places first) can land on
the wrong side of a ``…5`` boundary, so the ratio n/d of two integer-valued columns is rounded
with integer arithmetic only: ``(2·10^k·|n| + |d|) div (2·|d|) / 10^k``, signed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """n/d rounded half away from zero to ``places`` decimals; NULL if d is 0 or either is NULL.

    Both inputs must hold whole numbers (counts, or money scaled by 100).
    """
    n = _col(numerator).cast(WIDE_INT)
    d = _col(denominator).cast(WIDE_INT)
    scale = 10**places
    quotient = F.call_function(
        "div",
        F.abs(n) * F.lit(2 * scale).cast(WIDE_INT) + F.abs(d),
        F.abs(d) * F.lit(2).cast(WIDE_INT),
    )
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def pct(part: Column | str, whole: Column | str) -> Column:
    """100·part/whole rounded half up to 2 places; NULL if whole is 0."""
    return ratio_half_up(_col(part).cast(WIDE_INT) * F.lit(100), whole)


def money_units(amount: Column | str) -> Column:
    """A decimal(·,2) amount as a whole number of hundredths."""
    return (_col(amount) * F.lit(100)).cast(WIDE_INT)


def mean_half_up(total_units: Column | str, count: Column | str, unit: int = 1) -> Column:
    """Mean rounded half up to 2 places from a sum of whole ``unit`` fractions and a count.

    ``unit`` is 100 when the sum is in hundredths (money or rates), 1 for whole numbers.
    """
    return ratio_half_up(total_units, _col(count).cast(WIDE_INT) * F.lit(unit))


def round_half_even(x: Column | str, places: int = 2) -> Column:
    """Round a double half to even at ``places`` decimals, as NumPy rounds scores."""
    scale = float(10**places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)
