"""Strict parsing of numeric fields in JSON objects, built on ``from_json``.

``from_json`` alone is too lenient for validation: it ignores text after the first value, a field
read as a string no longer shows whether it was quoted, and fractions are rounded to doubles. The
input is preprocessed in three steps to work around this:

1. Every string, including keys, is prefixed with a marker to distinguish ``"1e3"`` from ``1e3``.
2. Floating-point field values are quoted to preserve their digits.
3. The text is wrapped in an array and followed by a sentinel object. The sentinel's key (``seal``)
   has no marker, so the input cannot forge it. The sentinel is parsed as the second element only
   if the input was exactly one value.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    when,
)

_MARKER = "~"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_MARKED_DECIMAL_PATTERN = rf"\A{_MARKER}(-?[0-9]+(?:\.[0-9]+)?)\z"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_FLOAT_PATTERN = rf"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?(?={_WHITESPACE_PATTERN}[,}}])"
# Capture everything through the colon before the next float, skipping strings, then the float.
_NEXT_FLOAT_PATTERN = rf'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!{_WHITESPACE_PATTERN}{_FLOAT_PATTERN}))*+:){_WHITESPACE_PATTERN}({_FLOAT_PATTERN})'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(json_col: str, names: Iterable[str]) -> Column:
    """Parse the named top-level fields from ``json_col``, keeping a duplicate key's last value.

    Select the result as a column, and read it with the other functions in this module.
    """
    fields = ", ".join(f"`{_MARKER}{name}`: string" for name in names)
    schema = f"items array<struct<{fields}, seal: boolean>>, corrupt string"
    marked = regexp_replace(json_col, _STRING_PATTERN, f'"{_MARKER}$1')
    marked = regexp_replace(marked, _NEXT_FLOAT_PATTERN, '$1"$2"')
    wrapped = concat(lit('{"items":['), marked, lit(',{"seal":true}]}'))
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def is_object(parsed: Column) -> Column:
    """Return whether the input was exactly one JSON object; never null."""
    has_sentinel = get(parsed["items"], 1)["seal"].isNotNull()
    return (
        parsed["corrupt"].isNull() & get(parsed["items"], 0).isNotNull() & has_sentinel
    )


def has_value(parsed: Column, name: str) -> Column:
    """Return whether the field is present and not JSON null."""
    return _get_field(parsed, name).isNotNull()


def number(parsed: Column, name: str) -> Column:
    """Return the field as a double if it is a number or a quoted plain decimal, else null."""
    text = _get_field(parsed, name)
    unquoted = regexp_extract(text, _MARKED_DECIMAL_PATTERN, 1)
    return when(text.startswith(_MARKER), unquoted).otherwise(text).try_cast("double")


def is_integral(parsed: Column, name: str) -> Column:
    """Return whether a field accepted by ``number`` is an integer, based on its original digits."""
    text = _get_field(parsed, name)
    digits = regexp_replace(text, r"[eE].*|[^0-9]", "")
    significant_len = length(rtrim(digits, lit("0")))
    int_len = length(regexp_extract(text, "[0-9]+", 0))
    exponent = coalesce(regexp_extract(text, "[eE](.*)", 1).try_cast("double"), lit(0))
    return (
        ~text.rlike("[.eE]")
        | (significant_len == 0)
        | (significant_len <= int_len + exponent)
    )


def _get_field(parsed: Column, name: str) -> Column:
    return get(parsed["items"], 0)[_MARKER + name]
