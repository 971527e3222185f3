"""Strict parsing of rules from text: a rule is returned only if it matches its source line exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    element_at,
    exists,
    expr,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
)

from basketry.functions.items import normalize_items
from basketry.functions.rendering import RULE_FORMAT
from basketry.operators.rules import RULE_COLUMNS

_METRICS_PATTERN = (
    r"\tconfidence=([0-9.]+)\tsupport_count=([0-9]+)\tsupport=([0-9.]+)\z"
)
_ANY_METRIC_PATTERN = r"\t(?:confidence|count|support|support_count)="


def validate_rule_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding a ``status`` and the typed rule columns, which are null unless the status is ``ok``.

    An invalid line gets the first status that applies:

    - ``blank``;
    - ``malformed``: no arrow, missing or duplicate metrics, or text that does not round-trip through the rule format;
    - ``ambiguous``: multiple arrows, for example when an item contains one;
    - ``bad_items``: a side that is empty, unsorted, untrimmed or has duplicates, or an item on both sides;
    - ``bad_figures``: a count of 0, a confidence above 1, or a support above the confidence.

    The text format has no escaping, so a comma inside an item is indistinguishable from a delimiter. If items may
    contain commas, read the Parquet output instead.
    """
    sides = split(regexp_replace("line", _METRICS_PATTERN, ""), " -> ")
    before_last_arrow = expr(
        "array_join(slice(_sides, 1, array_size(_sides) - 1), ' -> ')"
    )
    parsed = lines.withColumn("_sides", sides).withColumns(
        {
            "antecedent": split(before_last_arrow, ","),
            "consequent": split(element_at("_sides", -1), ","),
            "confidence": regexp_extract("line", _METRICS_PATTERN, 1).try_cast(
                "double"
            ),
            "support_count": regexp_extract("line", _METRICS_PATTERN, 2).try_cast(
                "bigint"
            ),
            "support": regexp_extract("line", _METRICS_PATTERN, 3).try_cast("double"),
        }
    )
    is_canonical = [
        col(side) == normalize_items(side) for side in ("antecedent", "consequent")
    ]
    status = (
        when(size(normalize_items(array("line"))) == 0, "blank")
        .when(~expr(RULE_FORMAT.line).eqNullSafe(col("line")), "malformed")
        .when(
            exists("_sides", lambda side: side.rlike(_ANY_METRIC_PATTERN)), "malformed"
        )
        .when(size("_sides") > 2, "ambiguous")
        .when(
            ~(is_canonical[0] & is_canonical[1])
            | arrays_overlap("antecedent", "consequent"),
            "bad_items",
        )
        .when(
            expr("support_count = 0 OR confidence > 1 OR support > confidence"),
            "bad_figures",
        )
        .otherwise("ok")
    )
    typed_columns = (
        when(col("status") == "ok", col(name)).alias(name) for name in RULE_COLUMNS
    )
    return parsed.withColumn("status", status).select(
        *lines.columns, "status", *typed_columns
    )
