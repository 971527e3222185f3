"""Build and validate basket records, the Parquet format read by streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketry.functions.items import split_record_tokens
from basketry.operators.baskets import collect_baskets

RECORD_COLUMNS = {
    "transaction_id": "bigint",
    "raw_line": "string",
    "items": "array<string>",
    "item_count": "bigint",
}
RECORD_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_COLUMNS.items())

# Checked in order: a record is labeled with the first fault that matches.
_FAULT_CONDITIONS = {
    "null_items": "items IS NULL",
    "void_elements": "array_contains(items, '') IS NOT FALSE",
    "wrong_count": "NOT item_count <=> size(items)",
    "wrong_line": "NOT items <=> _pieces",
}


def records_from_lines(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Parse each ``value`` into a record with a unique ID, skipping lines that are empty or contain only spaces.

    Item order and duplicates are preserved.
    """
    return (
        lines.where("trim(value) != ''")
        .select("value", split_record_tokens("value", delimiter).alias("items"))
        .selectExpr(
            "monotonically_increasing_id()", "value", "items", "bigint(size(items))"
        )
        .toDF(*RECORD_COLUMNS)
    )


def records_from_rows(rows: DataFrame, key: str) -> DataFrame:
    """Group long-format rows (integer ``key``, item) into one record per basket, with distinct items sorted as strings."""
    return (
        collect_baskets(rows, [key])
        .selectExpr(key, "sort_array(cast(items AS array<string>)) AS items")
        .selectExpr(
            f"bigint({key})", "array_join(items, ',')", "items", "bigint(size(items))"
        )
        .toDF(*RECORD_COLUMNS)
    )


def with_fault(records: DataFrame, delimiter: str = ",") -> DataFrame:
    """Add a ``fault`` column naming how a record deviates from the converter's output format, or null if it is valid."""
    missing_columns = [
        f"{name} {dtype}"
        for name, dtype in RECORD_COLUMNS.items()
        if (name, dtype) not in records.dtypes
    ]
    if missing_columns:
        raise ValueError(
            f"basket records need the columns {', '.join(missing_columns)}"
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _FAULT_CONDITIONS.items()
    )
    tokenized = records.withColumn(
        "_pieces", split_record_tokens("raw_line", delimiter)
    )
    return tokenized.selectExpr(
        "* EXCEPT (_pieces)", f"CASE {when_clauses} END AS fault"
    )


def count_faults(validated_records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize validation results for each ``by`` group.

    Returns ``by``, row_count, one count per fault, sound (valid rows) and repeated_ids (rows beyond the first per ID).
    """
    return validated_records.groupBy(*by).agg(
        expr("count(*) AS row_count"),
        *(expr(f"count_if(fault = '{name}') AS {name}") for name in _FAULT_CONDITIONS),
        expr("count_if(fault IS NULL) AS sound"),
        expr("count(*) - count(DISTINCT transaction_id) AS repeated_ids"),
    )
