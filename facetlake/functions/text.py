"""Text cleaning and the dashboard's LIKE patterns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def blank_to_null(col: Column | str) -> Column:
    """Empty or all-U+0020 text becomes null; tabs, U+00A0, U+3000 and padding are kept."""
    c = _col(col)
    return F.when(F.btrim(c, F.lit(" ")) != F.lit(""), c)


def remap_exact(col: Column | str, mapping: dict[str, str] | tuple[tuple[str, str], ...]) -> Column:
    """Exact, case- and space-sensitive value renames."""
    c = _col(col)
    pairs = mapping.items() if isinstance(mapping, dict) else mapping
    out = c
    for src, dst in pairs:
        out = F.when(c == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def fill_default(col: Column | str, default: str, sentinels: tuple[str, ...] = ()) -> Column:
    """Null, blank or a sentinel value becomes ``default``."""

    def filled(c: Column) -> Column:
        given = F.btrim(c, F.lit(" ")) != F.lit("")
        if sentinels:
            given = given & ~c.isin(*sentinels)
        return F.when(given, c).otherwise(F.lit(default))

    return once(_col(col), filled)


def escape_like(pattern: Column | str | None) -> Column:
    """A dashboard pattern rewritten for Spark's LIKE, whose escape character is backslash.

    Doubling each backslash makes it stand for itself, as the dashboard means it to.
    """
    if pattern is None:
        return F.lit(None).cast("string")
    if isinstance(pattern, str):
        return F.lit(pattern.replace("\\", "\\\\"))
    return F.replace(pattern, F.lit("\\"), F.lit("\\\\"))


def like_pattern(col: Column | str, pattern: str | None) -> Column:
    """Whole-text LIKE match of a literal dashboard pattern.

    ``None`` matches nothing.  A pattern without wildcards becomes an equality and a run of
    ``%`` becomes a null test, so that Parquet scans can push them down.
    """
    c = _col(col)
    if pattern is None:
        return F.lit(False)
    if pattern and set(pattern) == {"%"}:
        return c.isNotNull()
    if "%" not in pattern and "_" not in pattern:
        return c == F.lit(pattern)
    return c.like(pattern.replace("\\", "\\\\"))


def year_text(date_col: Column | str) -> Column:
    """The release year as decimal text, or ``%`` for an undated item."""
    return F.coalesce(F.year(_col(date_col)).cast("string"), F.lit("%"))
