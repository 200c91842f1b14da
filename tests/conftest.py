"""Shared fixtures: one local session for the whole run and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession

from ticketyard.schema import RAW_TICKET_SCHEMA


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ticketyard-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    # Intermediate tables go to spark.checkpoint.dir; tests set one only where the session has none.
    if not (session.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticketyard-tests-"))
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = f"{data_root}/odd"
    if not os.path.exists(path):
        pytest.skip("no odd-rows folder beside the scale folders")
    return path


def tickets(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw ticket rows from dicts; unnamed fields are NULL."""
    names = RAW_TICKET_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_TICKET_SCHEMA)


def fines(spark: SparkSession, pairs: list[tuple[int, float]]) -> DataFrame:
    return spark.createDataFrame(pairs, "code int, fine_amount double")
