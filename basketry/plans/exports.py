"""Conversion of wide CSV exports from external systems (feature_csv_lines), where each file has its own schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.jobs.convert import write_exports_as_text
from basketry.sources.scratch import new_scratch_path
from basketry.sources.tables import read_repartitioned


def raw_csv_files_to_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write valid lines as basket text, quarantine malformed lines, and return the status of each line."""
    output_dir = new_scratch_path(spark, "exports")
    validated = write_exports_as_text(
        read_repartitioned(spark, sf_dir, "feature_csv_lines"),
        f"{output_dir}/baskets",
        f"{output_dir}/rejects",
    )
    return validated.select("line_id", "status", "line")


RAW_CSV_FILES_TO_BASKETS_SQL = r"""
    WITH lines AS (
        SELECT line_id, string_split(header, ',') AS names,
               [if(field IN ('', 'NA', 'NaN'), NULL, field) FOR field IN string_split(value, ',')] AS fields,
               [place FOR place IN range(1, len(names) + 1) IF starts_with(names[place], 'feat_')] AS features
        FROM (SELECT *, first(value) OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS header
              FROM feature_csv_lines)
        WHERE value NOT IN ('', header))
    SELECT line_id,
           CASE WHEN len(fields) > len(names) THEN 'too_many_fields'
                WHEN len([1 FOR place IN features IF NOT regexp_full_match(fields[place], '-?[0-9]+(\.[0-9]+)?')]) > 0
                THEN 'bad_number' ELSE 'ok' END AS status,
           if(status = 'ok', coalesce(array_to_string(list_append(
               [names[place] FOR place IN features IF try_cast(fields[place] AS DOUBLE) > 0],
               'target_' || fields[list_position(names, 'target')]), ','), ''), NULL) AS line
    FROM lines"""
