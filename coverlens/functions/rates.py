"""Rates and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlens.functions.text import col_of


def pct(n, d) -> Column:
    """``n / d * 100`` to one decimal, halves to even; 0.0 when ``d`` is 0 or missing.

    The operations run in the order (n / d) * 100 * 10, then ``rint`` and / 10,
    which reproduces NumPy's scale-then-round-half-even exactly.  Rates are not
    capped at 100.
    """
    n, d = col_of(n), col_of(d)
    return F.when(d > 0, F.rint(n / d * 100 * 10) / 10).otherwise(F.lit(0.0))


def band(rate, cuts=(30.0, 50.0)) -> Column:
    """Uptake band: green at or above the upper cut, blue at or above the lower cut, else amber."""
    low, high = cuts
    r = col_of(rate)
    return F.when(r >= high, F.lit("green")).when(r >= low, F.lit("blue")).otherwise(F.lit("amber"))
