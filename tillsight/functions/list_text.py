"""Conversion between string arrays and literals like ``['a', 'b']``, since CSV has no array type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPES = {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r"}
_LENIENT_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
}


def format_list(names: Column) -> Column:
    """Format an array of strings as a Python list literal."""
    return F.concat(
        F.lit("["), F.array_join(F.transform(names, _quote), ", "), F.lit("]")
    )


def parse_list(text: Column) -> Column:
    """Parse a list literal into an array of strings; the inverse of :func:`format_list`.

    Text that is not a valid list becomes a single-element array, with outer brackets and quotes stripped.
    """
    parsed = F.when(
        text.rlike(r"(?s)^\s*\[.*\]\s*$"),
        F.from_json(text, "array<string>", _LENIENT_JSON_OPTIONS),
    )
    return F.when(
        text.isNotNull(), F.coalesce(parsed, F.array(F.btrim(text, F.lit("[]'\""))))
    )


def _quote(name: Column) -> Column:
    for character, escaped in _ESCAPES.items():
        name = F.replace(name, F.lit(character), F.lit(escaped))
    return F.concat(F.lit("'"), name, F.lit("'"))
