from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import CONFLICTING_COLUMNS, DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that creates a DataFrame from tuples, with extra columns to expose name collisions.

    The schema defaults to (doc_id, text).
    """
    return lambda rows, schema=DOCUMENT_SCHEMA: frame(rows, schema).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )
