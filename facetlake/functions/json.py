"""JSON parsing of the nested bronze values.

Lists are parsed once into Spark's VARIANT type.  Unlike ``from_json`` with an array schema,
this keeps the exact meaning of the data: text that is not valid JSON or whose top level is not
an array yields a null list, ``[]`` yields an empty list, and an element that is not an object
(or lacks the path) yields a null name instead of discarding the whole list.  An object may repeat
a key; its last value counts, as in most JSON readers.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from facetlake.functions.text import once


def accept_repeated_keys(spark: SparkSession) -> None:
    """Lets the session parse objects that repeat a key, which Spark otherwise treats as invalid JSON."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _values(col: Column | str, element: str) -> Column:
    """The JSON values that the text holds, each read as ``element``; null where it is of another kind."""
    accept_repeated_keys(SparkSession.active())
    c = F.col(col) if isinstance(col, str) else col
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))), "$", f"array<{element}>")


def _only(values: Column) -> Column:
    """The one value that the whole text is; in the brackets of ``_values``, trailing text no longer parses."""
    return once(values, lambda v: F.when(F.size(v) == 1, F.get(v, 0)))


def _variant(col: Column | str) -> Column:
    return _only(_values(col, "variant"))


def _parts(path: tuple[str, ...] | str) -> tuple[str, ...]:
    return (path,) if isinstance(path, str) else path


def _object_type(path: tuple[str, ...] | str) -> str:
    """The type of a JSON object of which only the text at ``path`` is wanted."""
    kind = "string"
    for p in reversed(_parts(path)):
        kind = f"struct<`{p}`: {kind}>"
    return kind


def _member(value: Column, path: tuple[str, ...] | str) -> Column:
    for p in _parts(path):
        value = value.getField(p)
    return value


def json_list_names(col: Column | str, path: tuple[str, ...] | str) -> Column:
    """array<string> of the value at ``path`` inside each element of a JSON list.

    Element order, repeats and null names are kept; names are not trimmed.
    """
    return _member(_only(_values(col, f"array<{_object_type(path)}>")), path)


def json_field(col: Column | str, path: tuple[str, ...] | str) -> Column:
    """Text of the member at ``path`` of a JSON object; null for invalid JSON or non-objects."""
    return _member(_only(_values(col, _object_type(path))), path)


def is_json_array(col: Column | str) -> Column:
    """True when the text is valid JSON with an array at top level (null for null text)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.try_variant_get(_variant(c), "$", "array<variant>").isNotNull()
    )


def is_json_object(col: Column | str) -> Column:
    """True when the text is valid JSON with an object at top level (null for null text)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.try_variant_get(_variant(c), "$", "map<string,variant>").isNotNull()
    )
