"""Fixtures for the edge-case and empty corpora that every operator must handle."""

import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, edge_case_rows

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "data",
    "score",
    "ids",
    "spans",
    "shard",
    "fingerprint",
    "position",
)


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 3})


@pytest.fixture(scope="session")
def odd_docs(table):
    docs = table(DOCUMENTS_SCHEMA, edge_case_rows()).repartition(3)
    return docs.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `a.b`"
    )


@pytest.fixture(scope="session")
def no_docs(table):
    return table(DOCUMENTS_SCHEMA, [])
