"""Parsing of landed JSON bodies: valuation replies and scoring requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUATION_KEYS = ["vin", "mean", "stdev", "count"]
# Standard JSON only: no single-quoted text (a Python dict's printout, say), no bare NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(body: Column, schema) -> Column:
    """``from_json`` with standard JSON only."""
    return F.from_json(body, schema, STRICT_JSON)


def object_keys(body: Column) -> Column:
    """Keys of a JSON object; NULL when the text is anything else, or an object with text after it."""
    # As the only element of an array, since the parser doesn't look beyond the first value.
    parsed = parse_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>")
    return F.when(F.size(parsed) == 1, F.map_keys(F.get(parsed, 0)))


def json_text(body: Column, key: str) -> Column:
    """A top-level value as text: strings unquoted, numbers as written, NULL for null or absent."""
    return F.coalesce(number_text(body, key), F.get_json_object(body, f"$.{key}"))


def number_text(body: Column, key: str) -> Column:
    """A top-level JSON number as written ('1.50' stays '1.50'); NULL for anything else.

    The parsers rewrite numbers, so the text comes from a pattern; of equal keys in nested objects, the one with the
    top-level value counts.
    """
    written = F.regexp_extract_all(body, F.lit(rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    value = parse_json(body, f"`{key}` double")[key]
    return F.get(F.filter(written, lambda x: x.try_cast("double") == value), 0)


def valuation_reject_reason(body: Column) -> Column:
    """Why a valuation reply is unusable, or NULL when it is usable."""
    keys = object_keys(body)
    has_all = F.lit(True)
    for key in VALUATION_KEYS:
        has_all = has_all & F.array_contains(keys, key)
    return (
        F.when(keys.isNull(), F.lit("bad_json"))
        .when(~has_all, F.lit("missing_key"))
        .when(valuation_count(body).isNull(), F.lit("null_count"))
    )


def valuation_count(body: Column) -> Column:
    """The reply's count if it is a JSON number; NULL if quoted or null."""
    return number_text(body, "count").try_cast("double")
