"""Regex capture helpers for reading fields out of page markup.

All helpers are native Spark expressions, so extraction runs inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character except a line feed: matches never cross a line break.
ANY = r"[^\n]"


def rx(text: Column, pattern: str) -> Column:
    """First capture of group 1: NULL when nothing matches, '' for an empty capture."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def field(details: Column, key: str) -> Column:
    """Text after the first ``key`` up to the nearest following '</dd><dt>' on the same line."""
    return rx(details, key + "(" + ANY + "*?)</dd><dt>")


def field_to_dd(details: Column, key: str) -> Column:
    """Text after the first ``key`` up to the nearest following '</dd>' on the same line."""
    return rx(details, key + "(" + ANY + "*?)</dd>")


def tail(text: Column) -> Column:
    """Text after the last '>', or all of it when there is none."""
    return F.substring_index(text, ">", -1)


def after_first(text: Column, marker: str) -> Column:
    """Text after the first ``marker``; NULL when the marker is absent."""
    pos = F.instr(text, marker)
    return F.when(pos > 0, F.substr(text, pos + F.lit(len(marker))))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
