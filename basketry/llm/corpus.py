"""Spark helpers shared by the corpus operators: input normalization and text processing in Arrow batch slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry.functions.literals import quote_identifier
from basketry.llm.arrays import slice_texts
from basketry.operators.joins import lookup_join
from basketry.sources.scratch import Materialized, store


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid column name collisions. Rows with a null id are dropped."""
    df = documents.select(
        col(id_column).cast("bigint").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    return df.where("id IS NOT NULL")


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to small record batch slices of ``df``, which must have a ``text`` column.

    ``func`` returns one array per output column and may produce any number of rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                yield pa.record_batch(list(func(batch[row_slice])), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def add_text_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    text: Column,
    *extra_columns: Column,
) -> DataFrame:
    """Add the columns that ``func`` computes from slices of texts, replacing existing columns with the same names."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def compute_columns(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in slice_texts(columns[0])
        )
        return pa.concat_arrays(
            [
                pa.record_batch(list(arrays), schema=arrow_schema).to_struct_array()
                for arrays in results
            ]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a downstream filter on its result.
    text_udf = arrow_udf(compute_columns, result_type).asNondeterministic()
    temp_column = unique_column_name(df, "annotation")
    new_columns = {field: col(temp_column)[field] for field in result_type.names}
    return (
        df.withColumn(temp_column, text_udf(text, *extra_columns))
        .withColumns(new_columns)
        .drop(temp_column)
    )


def wrap_documents(documents: DataFrame, id_column: str, **keys: Column) -> DataFrame:
    """Select ``id``, any extra keys, and the full row as a ``document`` struct to avoid name collisions in joins."""
    columns = (col(quote_identifier(name)) for name in documents.columns)
    key_columns = (
        key.alias(name)
        for name, key in {"id": col(id_column).cast("bigint"), **keys}.items()
    )
    return documents.select(*key_columns, struct(*columns).alias("document")).where(
        "id IS NOT NULL"
    )


def join_first_per_key(
    df: DataFrame, decisions: Materialized, keys: Sequence[str], *order_by: Column
) -> DataFrame:
    """Join each decision to the first of the ``n_rows`` wrapped rows that match its join keys.

    Only rows with duplicate keys are ranked. Ties are broken by the full row content, so task retries are
    deterministic.
    """
    unique_df = lookup_join(df, decisions.where("n_rows = 1"), keys)
    duplicates = store(decisions.frame.where("n_rows > 1"))
    if not duplicates.rows:
        return unique_df
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order_by, col("document").cast("string"))
    )
    deduplicated_df = (
        lookup_join(df, duplicates, keys)
        .withColumn("place", row_number)
        .where("place = 1")
        .drop("place")
    )
    return unique_df.unionByName(deduplicated_df)
