"""Exact money arithmetic.

Sums are taken over decimals, so totals do not depend on the order in
which partial sums meet after a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(c, precision: int = 18, scale: int = 2) -> Column:
    return F.col(c).cast(f"decimal({precision},{scale})") if isinstance(c, str) \
        else c.cast(f"decimal({precision},{scale})")


def dec_sum(c, precision: int = 18, scale: int = 2) -> Column:
    """Exact sum returned as ``decimal(precision, scale)``; null when all inputs are null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(f"decimal({precision},{scale})")


def exact_double_sum(c) -> Column:
    """Sum of a double money column taken as ``decimal(18,2)``, returned as double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("decimal(18,2)")).cast("double")


def ratio(num, den) -> Column:
    """``num / den`` as double, null when the denominator is null or zero."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))
