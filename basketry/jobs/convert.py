"""Input conversion jobs: wide CSV to basket text, and text or long-format rows to basket records."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_join, expr

from basketry.functions.items import validate_delimiter
from basketry.operators.exports import parse_export_baskets
from basketry.operators.features import feature_baskets
from basketry.operators.index import build_inverted_index
from basketry.operators.records import (
    RECORD_SCHEMA,
    count_faults,
    records_from_lines,
    records_from_rows,
    with_fault,
)
from basketry.operators.rule_lines import validate_rule_lines
from basketry.sources import filesystem
from basketry.sources.inputs import read_lines, read_wide_csv
from basketry.sources.results import read_batch_text
from basketry.sources.scratch import checkpoint

log = logging.getLogger(__name__)


def wide_csv_to_text(
    spark: SparkSession,
    source: str,
    output: str,
    with_label: bool = False,
    overwrite: bool = False,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Write one line of basket text per CSV row, and return the ``line`` column with any ``extra_columns``.

    The CSV is parsed only once, regardless of how often the result is read.
    """
    mode = _resolve_save_mode(spark, output, overwrite, source)
    baskets = feature_baskets(read_wide_csv(spark, source), with_label)
    lines = baskets.select(*extra_columns, array_join("items", ",").alias("line"))
    if extra_columns:
        lines = checkpoint(lines)
    lines.select("line").write.mode(mode).text(output)
    return lines if extra_columns else read_lines(spark, output).toDF("line")


def write_exports_as_text(
    lines: DataFrame, output: str, rejects_path: str
) -> DataFrame:
    """Write valid ``parse_export_baskets`` rows as basket text and the rest to ``rejects_path``; return all rows."""
    for path in (output, rejects_path):
        filesystem.require_absent(lines.sparkSession, path)
    parsed = checkpoint(
        parse_export_baskets(lines).withColumn(
            "value", expr("if(status = 'ok', null, value)")
        )
    )
    parsed.where("status = 'ok'").select("line").write.text(output)
    parsed.where("status != 'ok'").drop("line").write.parquet(rejects_path)
    return parsed.drop("value")


def text_to_records(
    spark: SparkSession,
    source: str,
    output: str,
    delimiter: str = ",",
    overwrite: bool = False,
) -> int:
    """Convert basket text to Parquet basket records, and return the record count."""
    validate_delimiter(delimiter)
    mode = _resolve_save_mode(spark, output, overwrite, source)
    return _write_records(
        records_from_lines(read_lines(spark, source), delimiter), output, mode
    )


def rows_to_records(
    rows: DataFrame, key: str, output: str, overwrite: bool = False
) -> int:
    """Convert long-format rows (``key``, item) to Parquet basket records, and return the record count."""
    return _write_records(
        records_from_rows(rows, key),
        output,
        _resolve_save_mode(rows.sparkSession, output, overwrite),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def audit_records(
    records: DataFrame, rejects_path: str, by: Sequence[str] = (), delimiter: str = ","
) -> DataFrame:
    """Write invalid records to ``rejects_path`` with their ``fault``, and return the ``count_faults`` summary."""
    validated = with_fault(records, delimiter)
    validated.withColumn(
        "fault", expr("explode(array_compact(array(fault)))")
    ).write.parquet(rejects_path)
    return count_faults(validated, by)


def load_rule_files(spark: SparkSession, source: str, rejects_path: str) -> DataFrame:
    """Apply ``validate_rule_lines`` to the files in a stream's batch directories and return all rows.

    Invalid lines are also written to ``rejects_path``.
    """
    filesystem.require_absent(spark, rejects_path)
    validated = checkpoint(validate_rule_lines(read_batch_text(spark, source)))
    validated.where("status != 'ok'").select(
        "batch_id", "line", "status"
    ).write.parquet(rejects_path)
    return validated


def write_item_index(baskets: DataFrame, basket_id: str, output: str) -> DataFrame:
    """Write the result of ``build_inverted_index`` to Parquet and read it back."""
    index = build_inverted_index(baskets, basket_id)
    index.write.parquet(output)
    return baskets.sparkSession.read.schema(index.schema).parquet(output)


def _resolve_save_mode(
    spark: SparkSession, output: str, overwrite: bool, source: str | None = None
) -> str:
    if not overwrite:
        filesystem.require_absent(spark, output)
        return "error"
    if source is not None and filesystem.is_within_folder(spark, source, output):
        raise ValueError(f"overwriting {output} would destroy the input {source}")
    return "overwrite"


def _write_records(records: DataFrame, output: str, mode: str) -> int:
    observation = Observation()
    records.observe(observation, expr("count(*) AS rows")).write.mode(mode).parquet(
        output
    )
    row_count = observation.get["rows"]
    log.info("wrote %d basket records to %s", row_count, output)
    return row_count
