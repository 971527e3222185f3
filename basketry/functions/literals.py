"""Helpers for embedding Python values as literals in a Spark plan."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType, DataType


def string_literal(value: str) -> str:
    """Quote a string as a SQL literal. Dollar signs are escaped to prevent Spark's ``${name}`` substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Sequence[Any], value_type: DataType) -> Column:
    """Build an array literal. Encoding it as JSON keeps it to one plan node regardless of length."""
    return from_json(
        lit(json.dumps(values)), ArrayType(value_type), {"mode": "FAILFAST"}
    )
