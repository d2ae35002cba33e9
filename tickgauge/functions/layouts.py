"""Regular expressions for the JSON layouts that producers use for nearly all payloads.

A matching payload is guaranteed to be a single well-formed JSON object with exactly the layout's fields.
A regex match is several times cheaper than JSON parsing. Layouts are only a fast path: other payloads
fall back to the full parser, and both paths give the same result.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class ValueFormat(NamedTuple):
    """A JSON type and a regex for one of its common serialized forms."""

    json_type: str
    pattern: str


Layout = Mapping[str, ValueFormat]

# Printable ASCII without quotes or backslashes, so no unescaping or encoding validation is needed.
_TEXT = ValueFormat("string", r'"[ !#-\[\]-~]*+"')
_PRICE = ValueFormat("string", r'"\d++\.\d++"')
_TIMESTAMP = ValueFormat(
    "string", r'"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?+(?:Z|[+-]\d\d:\d\d)"'
)
_NUMBER = ValueFormat(
    "number", r"-?(?:0|[1-9]\d{0,30}+)(?:\.\d{1,30}+)?+(?:[eE][+-]?\d{1,3}+)?+"
)
_ENTRY = rf'\{{"window":{_TEXT.pattern}(?:,{_TEXT.pattern}:{_NUMBER.pattern})*+\}}'
_ENTRIES = ValueFormat("array", rf"\[{_ENTRY}(?:,{_ENTRY})*+\]")

QUOTE: Layout = {"symbol": _TEXT, "price": _TEXT}
TICK: Layout = {"symbol": _TEXT, "price": _PRICE, "timestamp": _TIMESTAMP}
PACKED: Layout = {"timestamp": _TEXT, "symbol": _TEXT, "windows": _ENTRIES}
FLAT: Layout = {
    "timestamp": _TEXT,
    "symbol": _TEXT,
    "window": _TEXT,
    "avg_price": _NUMBER,
    "std_price": _NUMBER,
}


def matches_layout(text: Column, layout: Layout) -> Column:
    """Check whether ``text`` is a JSON object with exactly the layout's fields, order and value formats."""
    fields_pattern = ", ?".join(
        f'"{name}": ?{value_format.pattern}' for name, value_format in layout.items()
    )
    return text.rlike(rf"^\{{{fields_pattern}\}}\z")


def split_on_quotes(text: Column, layout: Layout) -> Column:
    """Split ``text`` on double quotes; null if it does not match ``layout``, which must have only string fields."""
    return F.when(matches_layout(text, layout), F.split(text, '"'))


def extract_field_values(tokens: Column, layout: Layout) -> dict[str, Column]:
    """Map field names to values in ``split_on_quotes`` tokens, which repeat as separator, name, colon, value."""
    return {name: tokens[4 * i + 3] for i, name in enumerate(layout)}
