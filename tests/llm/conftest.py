"""Small document tables, made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """A table of documents from (doc_id, text) pairs or full rows."""
    def make(rows, schema=SCHEMA):
        full = [row if len(row) > 2 else (*row, "en", "src", len(row[1] or "")) for row in rows]
        return spark.createDataFrame(full, schema).repartition(3)
    return make


@pytest.fixture
def folder(tmp_path):
    """Write tables to a folder as the query functions read them."""
    def write(**tables):
        for name, table in tables.items():
            table.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write
