"""Test helpers for comparing DataFrames with expected rows, DuckDB results and output files."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tests import brute

_SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def to_tuple(row) -> tuple:
    return tuple(to_tuple(value) if isinstance(value, list) else value for value in row)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [to_tuple(row) for row in df.collect()]


def assert_rows(df: DataFrame, expected_rows) -> None:
    """Assert that rows match in any order, including duplicate counts and with no floating-point tolerance."""
    actual = Counter(collect_rows(df))
    expected = Counter(map(to_tuple, expected_rows))
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:5]}, missing {list(expected - actual)[:5]}"


def run_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_duckdb(data_dir, sql)
    assert df.columns == columns
    assert_rows(df, expected)


def assert_scalable_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [
        name for name in _SLOW_OPERATORS if name in plan
    ], f"a step that does not scale in {plan}"


def get_shuffle_row_counts(executed_dfs: list[DataFrame]) -> list[int]:
    """Return the number of rows written by each shuffle in the executed DataFrames' plans."""

    def collect_counts(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        children = node.children()
        return node_counts + [
            count
            for i in range(children.size())
            for count in collect_counts(children.apply(i))
        ]

    return [
        count
        for df in executed_dfs
        for count in collect_counts(df._jdf.queryExecution().executedPlan())
    ]


def assert_profile_matches(profile, baskets) -> None:
    sizes = [len(items) for items in brute.non_empty_baskets(baskets)]
    assert (profile.basket_count, profile.max_size) == (len(sizes), max(sizes))
    assert profile.distinct_items == pytest.approx(
        len(brute.subset_counts(baskets, 1, 1)), rel=0.05, abs=2
    )
    assert profile.distinct_pairs == pytest.approx(
        len(brute.subset_counts(baskets, 2, 2)), rel=0.05, abs=2
    )
    for probability, quantile in ((0.5, profile.median_size), (0.99, profile.p99_size)):
        assert quantile in sizes
        assert sum(size <= quantile for size in sizes) >= (probability - 0.005) * len(
            sizes
        )
        assert sum(size < quantile for size in sizes) <= (probability + 0.005) * len(
            sizes
        )


def read_part_lines(output_dir: Path) -> list[str]:
    """Read all lines from a directory's part files, in filename order."""
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text("utf-8").split("\n")[:-1]
    ]


def write_lines(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(path)
