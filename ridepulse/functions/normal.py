"""Standard normal distribution helpers for test statistics.

Spark SQL has no normal distribution function, so these are vectorized
pandas UDFs over the Python standard library's exact ``erfc`` and
``NormalDist``; they only ever see a handful of test statistics.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STD = NormalDist()


def normal_cdf_value(z: float) -> float:
    """Phi(z)."""
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def normal_ppf_value(p: float) -> float:
    """The inverse of Phi."""
    return _STD.inv_cdf(p)


@F.pandas_udf(T.DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """2 (1 - Phi(|z|)), capped at 1; null stays null."""
    return z.map(lambda v: None if v is None or math.isnan(v) else min(1.0, math.erfc(abs(v) / math.sqrt(2.0))))
