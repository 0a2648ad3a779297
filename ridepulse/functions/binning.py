"""Equal-width histogram bins with the edges numpy uses.

``width_bucket`` and a plain ``floor((x - lo) / w)`` disagree with
``numpy.histogram`` near bin edges because of floating-point rounding.  The
expression below computes the candidate bin with floor, then moves it by one
when the value lies on the other side of the bin's recomputed edge, exactly
as numpy corrects its own estimate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equal_width_bin(x: Column | str, lo: Column | str, hi: Column | str, bins: int) -> Column:
    """Bin index 0..bins-1 of ``x`` on ``bins`` equal-width bins over [lo, hi].

    Bin i covers [lo + i*w, lo + (i+1)*w) and the last bin also holds ``hi``;
    ``lo < hi`` is expected (widen a constant range before calling).  Values
    outside [lo, hi] and nulls give null.
    """
    x, lo, hi = _col(x), _col(lo), _col(hi)
    width = (hi - lo) / F.lit(bins)
    guess = F.least(F.floor((x - lo) * F.lit(float(bins)) / (hi - lo)).cast("int"), F.lit(bins - 1))
    lower_edge = lo + guess.cast("double") * width
    upper_edge = lo + (guess + 1).cast("double") * width
    fixed = (
        F.when(x < lower_edge, guess - 1)
        .when((x >= upper_edge) & (guess < F.lit(bins - 1)), guess + 1)
        .otherwise(guess)
    )
    return F.when((x >= lo) & (x <= hi), fixed.cast("int"))


def bin_edges(lo: Column | str, hi: Column | str, index: Column | str, bins: int) -> tuple[Column, Column]:
    """Lower and upper edge of bin ``index``: lo + i*w and lo + (i+1)*w."""
    lo, hi, index = _col(lo), _col(hi), _col(index)
    width = (hi - lo) / F.lit(bins)
    return lo + index.cast("double") * width, lo + (index + 1).cast("double") * width
