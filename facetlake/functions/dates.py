"""Release-date parsing.

Valid text is exactly a four-digit year, two-digit month and two-digit day joined by ``-``
and naming a real calendar date.  The check does not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_lenient(col: Column | str) -> Column:
    """The date the text denotes, or null for any malformed text."""
    c = _col(col)
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def is_iso_date_text(col: Column | str) -> Column:
    """True when non-null text is a valid ``yyyy-MM-dd`` date, false when it is not."""
    c = _col(col)
    return parse_date_lenient(c).isNotNull()


def parse_date_strict(col: Column | str) -> Column:
    """The date the text denotes; any malformed non-null text fails the job."""
    c = _col(col)
    parsed = parse_date_lenient(c)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not a yyyy-MM-dd date: '"), c, F.lit("'"))).cast("date")
    )
