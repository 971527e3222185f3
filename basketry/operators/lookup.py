"""Map basket items to values from a lookup table.

Small tables are inlined into the query plan, so baskets are mapped without a shuffle. Larger tables are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    size,
    sort_array,
    transform,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType

from basketry.functions.literals import array_literal
from basketry.functions.subsets import explode_if_min_size
from basketry.operators.joins import lookup_join, with_row_id
from basketry.sources.scratch import Materialized

INLINE_LIMIT = 4096


def can_inline(item_type: DataType) -> bool:
    """Return whether items of this type round-trip through JSON unchanged."""
    return isinstance(item_type, (StringType, IntegralType))


def collect_inline_rows(table: Materialized) -> list[Row] | None:
    """Collect the rows of an already size-checked table with their item_hash, or return None if too many to inline.

    Invalid UTF-8 text cannot be inlined either, because it reaches Python with replacement characters.
    """
    rows = table.frame.selectExpr("*", "hash(item) AS item_hash").take(INLINE_LIMIT + 1)
    return (
        rows
        if len(rows) <= INLINE_LIMIT
        and not any("\ufffd" in str(row.item) for row in rows)
        else None
    )


def build_inline_lookup(
    entries: Sequence[tuple[Any, int, Any]], item_type: DataType, value_type: DataType
) -> Callable[[Column], Column]:
    """Build a column lookup function from (item, Spark hash of the item, value) entries. Unknown items map to null.

    Spark map lookups are linear scans, so the entries are split into small hash buckets instead.
    """
    num_buckets = max(len(entries), 1)
    items: list[list[Any]] = [[] for _ in range(num_buckets)]
    values: list[list[Any]] = [[] for _ in range(num_buckets)]
    for item, item_hash, value in entries:
        items[item_hash % num_buckets].append(item)
        values[item_hash % num_buckets].append(value)
    item_buckets = array_literal(items, ArrayType(item_type))
    value_buckets = array_literal(values, ArrayType(value_type))

    def lookup_value(item: Column) -> Column:
        bucket = pmod(F.hash(item), lit(num_buckets))
        position = array_position(get(item_buckets, bucket), item).cast("int")
        return get(get(value_buckets, bucket), position - 1)

    return lookup_value


def map_items(
    baskets: DataFrame, table: Materialized, column: str = "items", min_size: int = 1
) -> DataFrame:
    """Replace the items in ``column`` with their values from ``table`` (item, value), sorted by value.

    Unmatched items are dropped, as are baskets left with fewer than ``min_size`` values.
    """
    item_type, value_type = (
        table.frame.schema[name].dataType for name in ("item", "value")
    )
    rows = (
        collect_inline_rows(table)
        if table.broadcastable and can_inline(item_type)
        else None
    )
    if rows is None:
        return _map_items_by_join(baskets, table, column).where(
            size(column) >= min_size
        )
    entries = [
        (row.item, row.item_hash, row.asDict(recursive=True)["value"]) for row in rows
    ]
    lookup_value = build_inline_lookup(entries, item_type, value_type)
    values = sort_array(array_compact(transform(column, lookup_value)))
    return baskets.withColumn(column, explode_if_min_size(values, min_size))


def _map_items_by_join(
    baskets: DataFrame, table: Materialized, column: str
) -> DataFrame:
    other_columns = [name for name in baskets.columns if name != column]
    exploded = with_row_id(baskets, "_basket").select(
        "_basket", *other_columns, explode(column).alias("_item")
    )
    return (
        lookup_join(
            exploded, table.select("item AS _item", "value AS _value"), ["_item"]
        )
        .groupBy("_basket", *other_columns)
        .agg(sort_array(collect_list("_value")).alias(column))
        .select(*baskets.columns)
    )
