"""Parsers for JSON objects and their fields. Unparseable input yields null instead of raising an error."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE_HOUR_MINUTE = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d++)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_UP_TO_DELIMITER = r"""(?:"(?:[^"\\]++|\\.)*+"|[^"{}\[\],]++)*+[{}\[\],]"""

_OPENING = secrets.token_hex(6)
_CLOSING = secrets.token_hex(6)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unparsed",
}


def with_json_object(
    df: DataFrame, col_name: str, text: Column, schema: str
) -> DataFrame:
    """Parse ``text`` into a struct or map column; null unless it is exactly one UTF-8 JSON object matching ``schema``.

    ``from_json`` stops after the first value and accepts trailing text, so the payload is parsed as a one-element
    array inside a wrapper, between two random sentinel keys. A payload that tries to escape the array either
    causes a syntax error or changes the wrapper's keys.
    """
    prefix = F.lit(f'{{"wrapper":{{"{_OPENING}":[')
    suffix = F.lit(f'],"{_CLOSING}":[]}}}}')
    wrapper_schema = f"wrapper map<string, array<{schema}>>, unparsed string"
    wrapped_json = F.concat(prefix, F.try_validate_utf8(text), suffix)
    parsed_df = df.withColumn(
        col_name, F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
    )
    wrapper = F.col(col_name)["wrapper"]
    is_valid = (F.map_keys(wrapper) == F.lit([_OPENING, _CLOSING])) & F.col(col_name)[
        "unparsed"
    ].isNull()
    return parsed_df.withColumn(
        col_name,
        F.when(is_valid & (F.size(wrapper[_OPENING]) == 1), wrapper[_OPENING][0]),
    )


def drop_json_member(text: Column, name: str) -> Column:
    """Drop top-level members called ``name`` from a well-formed JSON object, preserving the rest verbatim."""
    remaining_members = F.filter(
        _split_members(text), lambda member: _get_member_name(member) != name
    )
    return F.concat(F.lit("{"), F.array_join(remaining_members, ","), F.lit("}"))


def extract_raw_number(text: Column, name: str) -> Column:
    """Extract a top-level number from a well-formed JSON object; null if it is missing or not numeric.

    Preserves the original notation, which a JSON parser would normalize.
    """
    member = F.try_element_at(
        F.filter(_split_members(text), lambda member: _get_member_name(member) == name),
        F.lit(-1),
    )
    raw_number = F.get(
        F.regexp_extract_all(member, F.lit(r":\s*+(-?\d[\d.eE+-]*+)\s*+\z")), 0
    )
    return F.when(text.rlike(r'"\s*+:\s*+-?\d'), raw_number)


def variant_to_string(field: Column) -> Column:
    """Convert a variant field to a string. Strings are unescaped, numbers use decimal notation, JSON null is null."""
    return F.try_variant_get(field, "$", "string")


def parse_price(text: Column) -> Column:
    """Parse a decimal string or ``NaN`` as a double. A plain cast would also accept ``12d``, ``0x1p3`` and ``inf``."""
    return F.when(
        text.rlike(rf"^\s*+(?:{_DECIMAL}|NaN)\s*+\z"), text.try_cast("double")
    )


def parse_statistic(text: Column) -> Column:
    """Parse like ``parse_price``, but also accept overflowed values, which the JSON writer emits as ``Infinity``."""
    return F.when(
        text.rlike(rf"^\s*+(?:{_DECIMAL}|NaN|[+-]?Infinity|[+-]INF)\s*+\z"),
        text.try_cast("double"),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp. Values without an offset are UTC, regardless of the session time zone."""
    with_seconds = F.regexp_replace(text, rf"^({_DATE_HOUR_MINUTE})(?!:)", "$1:00")
    normalized = (
        F.when(text.rlike(rf"^{_DATE_HOUR_MINUTE}{_SECONDS}{_ZONE}\z"), text)
        .when(
            text.rlike(rf"^{_DATE_HOUR_MINUTE}(?:{_SECONDS})?\z"),
            F.concat(with_seconds, F.lit("Z")),
        )
        .when(text.rlike(rf"^{_DATE_HOUR_MINUTE}{_ZONE}\z"), with_seconds)
    )
    return normalized.try_cast("timestamp")


def json_type(field: Column) -> Column:
    """Return the JSON type of a variant field: string, number, boolean, object, array or null."""
    sql_type = F.substring_index(F.schema_of_variant(field), "<", 1)
    return (
        F.when(field.isNull() | F.is_variant_null(field), "null")
        .when(sql_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(sql_type))
        .otherwise("number")
    )


def _split_members(text: Column) -> Column:
    """Split a well-formed JSON object at its top-level commas and braces into raw ``"name": value`` strings."""

    def scan_token(acc: Column, token: Column) -> Column:
        delimiter = F.right(token, F.lit(1))
        end = acc["end"] + F.length(token)
        depth = acc["depth"] + F.when(delimiter.isin("{", "["), 1).when(
            delimiter == ",", 0
        ).otherwise(-1)
        is_top_level = F.greatest(depth, acc["depth"]) == 1
        boundaries = F.when(is_top_level, F.array_append(acc["cuts"], end)).otherwise(
            acc["cuts"]
        )
        return F.struct(
            depth.alias("depth"), end.alias("end"), boundaries.alias("cuts")
        )

    def extract_members(acc: Column) -> Column:
        boundaries = acc["cuts"]
        ends = F.slice(boundaries, 2, F.size(boundaries))
        return F.transform(
            ends,
            lambda end, i: F.substr(text, boundaries[i] + 1, end - boundaries[i] - 1),
        )

    initial_state = F.expr(
        "named_struct('depth', 0, 'end', 0, 'cuts', cast(array() AS array<int>))"
    )
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_UP_TO_DELIMITER), 0),
        initial_state,
        scan_token,
        extract_members,
    )


def _get_member_name(member: Column) -> Column:
    return F.get(F.json_object_keys(F.concat(F.lit("{"), member, F.lit("}"))), 0)
