"""SQL expressions for formatting, parsing and sorting the lines of result files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class ResultFormat:
    """The schema of a result type, with SQL expressions for its output line and sort order."""

    schema: str
    line: str
    order: tuple[str, ...]

    def with_line(self, results: DataFrame) -> DataFrame:
        return results.withColumn("line", expr(self.line))

    def in_order(self, results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return results.orderBy(*by, *map(expr, self.order))


def _join_items_sql(items: str) -> str:
    return f"array_join(cast({items} AS array<string>), ',')"


def _format_six_decimals(column: str) -> str:
    """Format the exact value to six decimals with half-even rounding; ``format_string`` would round half up."""
    return f"format_number({column}, '0.000000')"


def _substring_before(delimiter: str, text: str = "line") -> str:
    return f"substring_index({text}, '{delimiter}', 1)"


def _substring_after(delimiter: str, text: str = "line") -> str:
    return f"substring_index({text}, '{delimiter}', -1)"


def _extract_metric(name: str) -> str:
    return _substring_before(r"\t", _substring_after(rf"\t{name}="))


# bread,milk<TAB>count=3<TAB>support=0.250000
ITEMSET_FORMAT = ResultFormat(
    schema="itemset array<string>, support_count bigint, support double",
    line=rf"concat({_join_items_sql('itemset')}, '\tcount=', support_count, '\tsupport=', {_format_six_decimals('support')})",
    order=("size(itemset)", "itemset"),
)
_ITEMS_EXPR = _substring_before(r"\tcount=")
ITEMSET_PARSE_EXPRS = (
    f"split({_ITEMS_EXPR}, ',') AS itemset",
    f"bigint({_extract_metric('count')}) AS support_count",
    f"double({_extract_metric('support')}) AS support",
)

# bread -> milk<TAB>confidence=0.750000<TAB>support_count=3<TAB>support=0.250000
RULE_FORMAT = ResultFormat(
    schema=(
        "antecedent array<string>, consequent array<string>, confidence double, support_count bigint, support double"
    ),
    line=(
        rf"concat({_join_items_sql('antecedent')}, ' -> ', {_join_items_sql('consequent')},"
        rf" '\tconfidence=', {_format_six_decimals('confidence')},"
        rf" '\tsupport_count=', support_count, '\tsupport=', {_format_six_decimals('support')})"
    ),
    order=("size(antecedent) + size(consequent)", "antecedent", "consequent"),
)
