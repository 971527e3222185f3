"""Column expressions for splitting basket text into items and normalizing item arrays."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    trim,
    when,
)

WHITESPACE_DELIMITER = "whitespace"

# Whitespace around or between items: Unicode whitespace (highest code point U+3000) plus U+001C to U+001F.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"


def validate_delimiter(delimiter: str) -> str:
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    return delimiter


def clean_item(item: Column | str) -> Column:
    """Strip leading and trailing whitespace, returning null if the result is empty."""
    return nullif(_strip_whitespace(item), lit(""))


def strip_items(items: Column | str) -> Column:
    """Strip items and drop null or empty ones, preserving order and duplicates. This is sufficient for mining."""
    return array_remove(
        transform(
            items,
            lambda item: coalesce(_strip_whitespace(item.cast("string")), lit("")),
        ),
        "",
    )


def split_items(line: Column | str, delimiter: str = ",") -> Column:
    """Split a line into items, cleaned as in ``strip_items``. The delimiter is literal unless it is ``whitespace``.

    When a regex can match the items directly, splitting and stripping take a single pass in generated code.
    """
    if delimiter == WHITESPACE_DELIMITER:
        return regexp_extract_all(line, lit(f"[^{_WHITESPACE_CLASS}]+"), 0)
    separator = _literal_pattern(delimiter)
    if len(delimiter) > 1:
        return strip_items(split(line, separator))
    boundary_char = f"[^{separator}{_WHITESPACE_CLASS}]"
    return regexp_extract_all(
        line, lit(f"{boundary_char}(?:[^{separator}]*{boundary_char})?"), 0
    )


def normalize_items(items: Column | str) -> Column:
    """Return the stripped, deduplicated, non-empty items sorted by code point. Null becomes an empty array."""
    return _canonicalize_items(strip_items(items))


def parse_items(line: Column | str, delimiter: str = ",") -> Column:
    """Parse a line into a normalized item array."""
    return _canonicalize_items(split_items(line, delimiter))


def split_record_tokens(line: Column | str, delimiter: str = ",") -> Column:
    """Split a line into the non-empty tokens stored in basket records, preserving order and duplicates.

    Only plain spaces are trimmed, and ``whitespace`` means ASCII whitespace; further cleaning happens during mining.
    """
    if delimiter == WHITESPACE_DELIMITER:
        return regexp_extract_all(line, lit(r"\S+"), 0)
    return array_remove(
        transform(split(line, _literal_pattern(delimiter)), lambda token: trim(token)),
        "",
    )


def _strip_whitespace(item: Column | str) -> Column:
    """Strip whitespace, using a shorter trim set for ASCII text because ``btrim`` scans the set byte by byte."""
    is_ascii = octet_length(item) == length(item)
    return btrim(
        item,
        when(is_ascii, "".join(filter(str.isascii, WHITESPACE_CHARS))).otherwise(
            WHITESPACE_CHARS
        ),
    )


def _canonicalize_items(stripped_items: Column) -> Column:
    return coalesce(sort_array(array_distinct(stripped_items)), array())


def _literal_pattern(delimiter: str) -> str:
    return re.escape(validate_delimiter(delimiter))
