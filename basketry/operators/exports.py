"""Parse raw, unquoted lines from wide CSV exports whose schema varies by file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketry.operators.features import FEATURE_PREFIX, LABEL_COLUMN, LABEL_PREFIX
from basketry.operators.joins import lookup_join
from basketry.sources.scratch import store

# Export formats for missing values, numbers and positive numbers.
_MISSING_VALUES = "'', 'NA', 'NaN'"
_NUMBER_PATTERN = r"r'\A-?[0-9]+(\.[0-9]+)?\z'"
_POSITIVE_PATTERN = r"r'\A[0.]*[1-9]'"


def parse_export_baskets(lines: DataFrame) -> DataFrame:
    """Parse the data lines (line_id, file_name, line_no, value), adding a ``status`` and a basket ``line``.

    The first line of each file is its header; empty lines and repeated headers are dropped. The status is
    ``too_many_fields``, ``bad_number`` or ``ok``. For ``ok`` rows, ``line`` lists the positive features in header
    order, followed by the label if the file has one. Otherwise it is null.
    """
    has_value = f"_fields[at] NOT IN ('0', {_MISSING_VALUES}) AND startswith(get(_names, at), '{FEATURE_PREFIX}')"
    features_expr = f"transform(filter(_stated, at -> _fields[at] RLIKE {_POSITIVE_PATTERN}), at -> _names[at])"
    label_expr = f"if(get(_fields, _label) NOT IN ({_MISSING_VALUES}), '{LABEL_PREFIX}' || get(_fields, _label), null)"
    return (
        _with_header_info(lines)
        .where("value != '' AND value != _header")
        .selectExpr("*", "split(value, ',') AS _fields")
        .selectExpr(
            "*", f"filter(sequence(0, size(_fields) - 1), at -> {has_value}) AS _stated"
        )
        .selectExpr(
            "*",
            "CASE WHEN size(_fields) > size(_names) THEN 'too_many_fields'"
            f" WHEN exists(_stated, at -> _fields[at] NOT RLIKE {_NUMBER_PATTERN}) THEN 'bad_number' ELSE 'ok' END AS status",
        )
        .withColumn(
            "line",
            expr(
                f"if(status = 'ok', concat_ws(',', {features_expr}, {label_expr}), null)"
            ),
        )
        .select(*lines.columns, "status", "line")
    )


def _with_header_info(lines: DataFrame) -> DataFrame:
    """Add each file's header (``_header``), column names (``_names``) and label index (``_label``) to its lines.

    Spark applies the one-line-per-file limit before the shuffle. Many files share a few layouts, so each file
    references its layout by a digest, which keeps both lookup tables small.
    """
    ranked = lines.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS place",
    )
    headers = store(
        ranked.where("place = 1").selectExpr(
            "file_name", "sha2(value, 256) AS _layout", "value"
        )
    )
    layouts = (
        headers.spread(headers.rows)
        .selectExpr("_layout", "value AS _header")
        .distinct()
        .selectExpr("*", "split(_header, ',') AS _names")
        .selectExpr("*", f"int(array_position(_names, '{LABEL_COLUMN}')) - 1 AS _label")
    )
    lines_with_layout = lookup_join(
        lines, headers.select("file_name", "_layout").tightened(), ["file_name"]
    )
    return lookup_join(lines_with_layout, store(layouts), ["_layout"])
