"""Shared fixtures: one local Spark session and the hand-written ``edge`` cells."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cellar.sources.cells import CELL_SCHEMA


def _session() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="cellar-tests-", dir="/tmp")
    spark = (
        SparkSession.builder.master("local[*]")
        .appName("cellar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.cellar.root", os.path.join(scratch, "out"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return spark


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return _session()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def B(text: str) -> bytes:
    return text.encode("utf-8")


# Hand-written cells covering every edge case of the jobs: range bounds that
# are not prefixes, versions, ties, quotes, separators, odd qualifiers and
# malformed UTF-8. (row_key, family, qualifier, ts, value)
EDGE_ROWS = [
    (B("demo:7:z"), "details_v2", B("id"), 1, B("7")),
    (B("demo:80:a"), "details_v2", B("id"), 1, B("800")),
    (B("demo:8:"), "details_v2", B("id"), 1, B("80")),
    (B("demo:8:a"), "details_v2", B("id"), 1, B("1")),
    (B("demo:8:a"), "details_v2", B("name"), 1, B("Old")),
    (B("demo:8:a"), "details_v2", B("name"), 2, B("Ann")),
    (B("demo:8:a"), "details_v2", B("email"), 1, B("a@x")),
    (B("demo:8:a"), "details_v2", B("tag:1"), 1, B("red")),
    (B("demo:8:a"), "details_v2", B("tag:2"), 1, B("blue")),
    (B("demo:8:a"), "details_v2", B("tag:10"), 1, B("green")),
    (B("demo:8:a"), "details_v2", B("tag:3"), 1, B("red")),
    (B("demo:8:b"), "details_v2", B("id"), 1, B("2")),
    (B("demo:8:b"), "details_v2", B("name"), 1, B('Bo "B"')),
    (B("demo:8:b"), "details_v2", B("note"), 1, B("x,y#z\\w")),
    (B("demo:8:b"), "other", B("email"), 1, B("b@x")),
    (B("demo:8:c"), "details_v2", B("name"), 1, B("Cy")),
    (B("demo:8:c"), "details_v2", B("email"), 1, b""),
    (B("demo:8:d"), "details_v2", B("id:0"), 1, B("4")),
    (B("demo:8:d"), "details_v2", B("id:1"), 1, B("44")),
    (B("demo:8:d"), "details_v2", B("name"), 1, B("Di")),
    (B("demo:8:d"), "details_v2", B("email:work"), 1, B("d@x")),
    (B("demo:8:e"), "other", B("id"), 1, B("5")),
    (B("demo:8:f"), "details_v2", B("id"), 1, B("6")),
    (B("demo:8:f"), "details_v2", b"", 1, B("p")),
    (B("demo:8:f"), "details_v2", B(":q"), 1, B("r")),
    (B("demo:8:f"), "details_v2", B('a"b:c:d'), 1, B("s")),
    (B("demo:8:f"), "details_v2", B("bin"), 1, b"\xff"),
    (B("demo:8:g"), "details_v2", B("id"), -1, B("8")),
    (B("demo:90:a"), "details_v2", B("id"), 1, B("900")),
    (B("demo:9:"), "details_v2", B("id"), 1, B("9")),
    (B("été:1"), "details_v2", B("name"), 1, B("Zed")),
]


@pytest.fixture(scope="session")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, CELL_SCHEMA)
