"""Numeric helpers: NaN cleaning and exact half-up rounding of medians.

Ratings are recorded in hundredths.  Medians are taken over integer hundredths, so that a
median of an even count is an exact ``x.5`` hundredth and rounds half up without the binary
floating point drift that ``round`` on a double midpoint would suffer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null; every other value, 0 and null included, is unchanged."""
    c = _col(col)
    return F.when(~F.isnan(c), c)


def hundredths(col: Column | str) -> Column:
    """A rating as a whole number of hundredths (bigint)."""
    return F.round(_col(col) * 100).cast("bigint")


def round_half_up_from_hundredths(col: Column | str) -> Column:
    """A median in hundredths (a multiple of 0.5) rounded half up to 2 decimals."""
    return F.floor(_col(col) + F.lit(0.5)) / F.lit(100.0)
