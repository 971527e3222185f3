"""Convert numeric feature rows to baskets of their positive features and, optionally, the class label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegralType, StringType

from basketry.functions.literals import string_literal

FEATURE_PREFIX = "feat_"
LABEL_COLUMN = "target"
LABEL_PREFIX = "target_"


def feature_baskets(
    df: DataFrame, with_label: bool = False, prefix: str = FEATURE_PREFIX
) -> DataFrame:
    """Replace the feature columns with ``items``: positive feature names in column order, then the optional label.

    Features may be numeric or string columns; null, NaN and non-numeric strings are skipped. The label is also
    skipped if it is null or empty, or if its column is missing.
    """
    # Column names can contain arbitrary characters, so alias features by position for use in the SQL expression.
    aliases = [
        f"_feature_{i}" if name.startswith(prefix) else name
        for i, name in enumerate(df.columns)
    ]
    features = {
        name: field
        for name, field in zip(aliases, df.schema, strict=True)
        if name != field.name
    }
    item_exprs = [
        f"if({_is_positive(name, field.dataType)}, {string_literal(field.name)}, null)"
        for name, field in features.items()
    ]
    if with_label and LABEL_COLUMN in aliases:
        item_exprs.append(
            f"concat('{LABEL_PREFIX}', nullif(string({LABEL_COLUMN}), ''))"
        )
    passthrough_expr = f"* EXCEPT ({', '.join(features)})" if features else "*"
    basket_expr = f"filter(array({', '.join(item_exprs) or 'string(null)'}), item -> item IS NOT NULL) AS items"
    return df.toDF(*aliases).selectExpr(passthrough_expr, basket_expr)


def _is_positive(column: str, data_type: DataType) -> str:
    """Build a SQL predicate that checks whether ``column`` is positive.

    NaN is replaced with zero because Spark orders it above all numbers. Most strings are "0", so those skip the cast.
    """
    if isinstance(data_type, IntegralType):
        return f"{column} > 0"
    if isinstance(data_type, StringType):
        return f"{column} != '0' AND nanvl(try_cast({column} AS double), 0D) > 0D"
    return f"nanvl(double({column}), 0D) > 0D"
