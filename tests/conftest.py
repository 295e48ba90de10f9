"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from itertools import count

import numpy as np
import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import read_rows, write_parquet, write_tables
from waybill.schemas import to_ddl
from waybill.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "waybill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "3",
            # Small results must stay in several partitions, as large ones would.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
            # Use a zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Checksum files double the number of small files that each micro-batch writes.
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Spark forks on startup, after which large solves hang in OpenBLAS 0.3.30 unless a matmul restarts its threads.
    np.dot(np.ones((512, 512)), np.ones((512, 512)))
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Force many shuffle partitions, even for small inputs."""
    settings = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield 12


@pytest.fixture
def frame(spark, tmp_path):
    """Return a factory that builds a DataFrame from a schema and rows (tuples, or dicts that may omit columns)."""
    file_ids = count()

    def create_dataframe(schema, rows):
        path = tmp_path / f"frame-{next(file_ids)}.parquet"
        write_parquet(path, schema, rows)
        return spark.read.schema(to_ddl(schema)).parquet(str(path))

    return create_dataframe


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that doesn't exist yet."""
    return str(tmp_path / "out")


def sample_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables with ties, nulls, duplicates and skew (one order has a third of the rows)."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, small_dir):
    """Write the sample tables with edge-case rows appended."""
    tables = {
        name: read_rows(small_dir, name) + rows
        for name, rows in generate_edge_case_tables(seed=2).items()
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
