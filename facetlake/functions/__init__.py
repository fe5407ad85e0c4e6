"""Column-level building blocks.  Each returns a ``Column`` made only of Spark built-ins,
so that every expression stays inside whole-stage code generation."""

from facetlake.functions.dates import is_iso_date_text, parse_date_lenient, parse_date_strict
from facetlake.functions.json import (
    is_json_array,
    is_json_object,
    json_field,
    json_list_names,
)
from facetlake.functions.numeric import hundredths, nan_to_null, round_half_up_from_hundredths
from facetlake.functions.text import (
    blank_to_null,
    escape_like,
    fill_default,
    like_pattern,
    remap_exact,
    year_text,
)

__all__ = [
    "blank_to_null",
    "escape_like",
    "fill_default",
    "hundredths",
    "is_iso_date_text",
    "is_json_array",
    "is_json_object",
    "json_field",
    "json_list_names",
    "like_pattern",
    "nan_to_null",
    "parse_date_lenient",
    "parse_date_strict",
    "remap_exact",
    "round_half_up_from_hundredths",
    "year_text",
]
