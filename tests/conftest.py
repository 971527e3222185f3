from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry.operators import joins, pairs, rules
from basketry.sources import scratch
from tests.compare import assert_scalable_plan

# Allow one retry per task, and use a non-UTC time zone to expose date shift bugs.
_SETTINGS = {
    "spark.master": "local[4,2]",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # The remaining settings reduce overhead across thousands of small jobs without affecting query plans.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    context = SparkContext.getOrCreate(SparkConf().setAll(list(_SETTINGS.items())))
    context.setLogLevel("ERROR")
    session = SparkSession.builder.getOrCreate()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "set TEST_DATA_DIR to the folder of the sample tables"
    )


@pytest.fixture(autouse=True)
def executed(monkeypatch) -> list[DataFrame]:
    """Record each DataFrame a test checkpoints, writes or collects, and fail on cross joins or row-wise UDFs."""
    executed_dfs = []

    def with_plan_check(action):
        def wrapper(df: DataFrame, *args):
            assert_scalable_plan(df)
            executed_dfs.append(df)
            return action(df, *args)

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            ClassicDataFrame, name, with_plan_check(getattr(ClassicDataFrame, name))
        )
    monkeypatch.setattr(
        ClassicDataFrame,
        "write",
        property(with_plan_check(ClassicDataFrame.write.fget)),
    )
    return executed_dfs


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from tuples and a DDL schema."""

    def create_df(rows, schema: str) -> DataFrame:
        struct_type = StructType.fromDDL(schema)
        records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )

    return create_df


@pytest.fixture(scope="session")
def basket_frame(frame):
    """Return a factory that creates an (id, items) DataFrame from item lists."""
    return lambda baskets: frame(enumerate(baskets), "id bigint, items array<string>")


@pytest.fixture
def large(monkeypatch) -> None:
    """Force the large-input code paths by disabling broadcasts and lowering the hot key and size thresholds."""
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 40)
    monkeypatch.setattr(joins, "TILE_SIDE", 8)
    monkeypatch.setattr(pairs, "LONG_BASKET", 8)
    monkeypatch.setattr(rules, "WORTH_PRUNING_SPLITS", 0)


@pytest.fixture(params=["small", "large"])
def any_size(request) -> None:
    if request.param == "large":
        request.getfixturevalue("large")
