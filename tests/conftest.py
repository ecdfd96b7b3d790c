"""Shared test fixtures, including the local Spark session and the data directories."""

import contextlib
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import distribution, lookup, ordering
from flowsift.runtime import (
    CHECKPOINT_SETTING,
    build_session,
    checkpoint,
    get_shared_folder,
)
from flowsift.sources import files
from flowsift.sources.output import Output


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Start Spark outside the repository so that, as on a cluster, workers cannot import the package.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_SETTING: str(work_dir / "checkpoints"),
    }
    with contextlib.chdir(work_dir):
        session = build_session("flowsift tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale).resolve())


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """Return a data directory with enough rows to evaluate model accuracy."""
    return _get_data_dir("sf0.01")


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> Output:
    return Output(spark, str(tmp_path / "out"))


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the large-table code paths on small inputs: use many buckets and disable broadcast lookups."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(ordering, "MIN_BUCKET_ROWS", 5)


@pytest.fixture
def new_copies(spark: SparkSession) -> Callable[[], set[str]]:
    """Return a function that lists the staging paths created during the test that still exist."""
    pattern = f"{get_shared_folder(spark)}/stage-*"
    initial_paths = set(files.glob_paths(spark, pattern))
    return lambda: set(files.glob_paths(spark, pattern)) - initial_paths


@pytest.fixture
def stored_counts(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Return a list that records the row count of each checkpointed value-count table."""
    row_counts = []

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        row_counts.append((checkpointed_df := checkpoint(df)).count())
        return checkpointed_df

    monkeypatch.setattr(distribution, "checkpoint", checkpoint_spy)
    return row_counts
