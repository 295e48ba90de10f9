"""Fixtures for building document tables."""

from __future__ import annotations

from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that builds a multi-file table from tuples and Arrow types, adding ``CONFLICTING_COLUMNS``."""
    table_ids = count()

    def create_table(rows, **types):
        table_dir = tmp_path / f"table-{next(table_ids)}"
        table_dir.mkdir()
        for part in range(3):
            part_rows = rows[part::3]
            columns = {
                name: pa.array([row[i] for row in part_rows], types[name])
                for i, name in enumerate(types)
            }
            extra_columns = {
                name: pa.array([name] * len(part_rows), "string")
                for name in CONFLICTING_COLUMNS
            }
            pq.write_table(
                pa.table(columns | extra_columns), table_dir / f"{part}.parquet"
            )
        return spark.read.parquet(str(table_dir))

    return create_table


@pytest.fixture
def documents(table):
    """Return a factory that builds a documents table from ``(doc_id, text)`` pairs."""
    return lambda rows: table(rows, doc_id="int64", text="string")


@pytest.fixture(scope="session")
def sample_documents(small_dir):
    """Return the sample documents as ``(doc_id, text)`` pairs."""
    rows = pq.read_table(
        f"{small_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    return [(row["doc_id"], row["text"]) for row in rows]
