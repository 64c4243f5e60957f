"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.command_line import write_lines
from tests.comparison import connect
from tests.made_up import write_edge_case_dataset
from visitodds import build_session

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
COALESCE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of a test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing so small inputs use large-data execution paths."""
    configure(BROADCAST_THRESHOLD, "-1")
    configure(COALESCE_PARTITIONS, "false")


@pytest.fixture(params=["small", "large"])
def either_route(request):
    """Run a test on both the small-data and large-data execution paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def delivered(small_dir, tmp_path_factory) -> dict:
    """Rebuild the source CSV files from the sample's raw lines and return their directories."""
    csv_dir = tmp_path_factory.mktemp("delivered")
    lines_sql = "FROM session_csv_lines UNION ALL FROM hit_csv_lines"
    lines_by_file_sql = (
        f"SELECT file_name, list(line ORDER BY line_no) FROM ({lines_sql}) GROUP BY 1"
    )
    for file_name, lines in connect(small_dir).execute(lines_by_file_sql).fetchall():
        write_lines(csv_dir / file_name, lines)
    return {"session_files": csv_dir / "sessions", "hit_files": csv_dir / "hits"}
