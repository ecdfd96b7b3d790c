"""Spark session configuration, scratch space on shared storage, and size-limited collection to the driver."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsift.errors import SizeLimitExceededError
from flowsift.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
COLLECTED_ROWS_SETTING = "spark.flowsift.maxCollectedRows"
MAX_COLLECTED_ROWS = 100_000
MAX_CONCURRENT_JOBS = 8
MIN_TASK_ROWS = 50_000

# HotSpot does not JIT-compile methods over 8000 bytes, which whole-stage codegen exceeds with forty columns.
# With this limit Spark generates several short methods for such a stage, which run several times faster.
SQL_DEFAULTS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
APPLICATION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def build_session(
    app_name: str = "flowsift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``."""
    config = {**APPLICATION_DEFAULTS, **SQL_DEFAULTS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        apply_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SQL_DEFAULTS
) -> None:
    """Apply defaults for config keys that are not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which is optional only in local mode."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if folder is None and not context.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="flowsift-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` like :func:`checkpoint`, but as Parquet, so wide tables benefit from column pruning.

    The files are deleted when the enclosing :func:`temporary_stages` exits, or otherwise when the application ends.
    """
    return _materialize_to_parquet(frame, _new_staging_path(frame.sparkSession))


def _new_staging_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "stage")
    if (cleanup := _cleanup_stack.get()) is not None:
        cleanup.callback(_delete_owned_path, spark, path)
    return path


def _materialize_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    frame.write.parquet(path)
    filesystem, hadoop_path = files.resolve(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    return spark.read.schema(frame.schema).parquet(path)


def _delete_owned_path(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = files.resolve(spark, path)
    filesystem.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from :func:`new_scratch_path` and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        _delete_owned_path(spark, path)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete data staged in a block or decorated function on exit. Lazy results must not read it afterwards."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


class RollingCheckpoint:
    """The latest ``frame`` of an iterative computation. Each step is staged and replaces the previous one."""

    def __init__(self, start: DataFrame):
        self.frame, self._path = start, None

    def advance(self, step: Callable[[DataFrame], DataFrame]) -> None:
        """Stage ``step(frame)``, then delete its intermediate data and the previous result, but never ``start``."""
        spark = self.frame.sparkSession
        path = _new_staging_path(spark)
        with temporary_stages():
            self.frame = _materialize_to_parquet(step(self.frame), path)
        if self._path:
            _delete_owned_path(spark, self._path)
        self._path = path


class RollingState:
    """The cached state of an iterative job, checkpointed every ``interval`` steps.

    Lost partitions are recomputed from the last checkpoint. Older checkpoints are deleted to keep storage bounded.
    """

    def __init__(self, spark: SparkSession, start: RDD, interval: int):
        self.spark = spark
        self.rdd = start
        self.interval = interval
        self._n_steps = 0
        self._cached: list[RDD] = []
        self._stored: list[RDD] = []

    def advance(self, step: Callable[[Any], Any]) -> None:
        """Lazily map ``step`` over ``rdd``. Run an action on ``rdd`` to materialize it before the next step."""
        self._release(keep=1)
        self.rdd, self._n_steps = (
            self.rdd.map(step).persist(StorageLevel.MEMORY_AND_DISK_DESER),
            self._n_steps + 1,
        )
        self._cached.append(self.rdd)
        if self._n_steps % self.interval == 0:
            get_shared_folder(self.spark)
            self.rdd.checkpoint()
            self._stored.append(self.rdd)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._stored) > keep:
            if checkpoint_path := self._stored.pop(0).getCheckpointFile():
                _delete_owned_path(self.spark, checkpoint_path)

    def __enter__(self) -> "RollingState":
        return self

    def __exit__(self, *_: object) -> None:
        self._release(keep=0)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def task_count(spark: SparkSession, n_rows: float = math.inf) -> int:
    """Return the partition count for a compute-heavy stage that AQE would coalesce because of its small input.

    Uses the session's shuffle partition count, reduced if the stage is known to have few rows, with a minimum of
    one partition per core.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        int(min(shuffle_partitions, n_rows / MIN_TASK_ROWS)),
    )


def cache_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory across executors, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    sizes = sorted(executor.totalOnHeapStorageMemory() for executor in executors)
    # On a cluster one entry is the driver, which caches nothing. Exclude the largest entry, as it may be the driver.
    return sum(sizes[:-1] or sizes)


def spread(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that has too few splits to use all cores. Larger scans are not shuffled."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() > cores or len(scan.inputFiles()) >= cores:
        return scan
    return scan.repartition(cores, *keys)


def concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = MAX_CONCURRENT_JOBS
) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def collect_bounded(
    frame: DataFrame, description: str, limit: int | None = None
) -> list[Row]:
    """Collect all rows to the driver, raising an error rather than truncating if there are more than ``limit``.

    ``limit`` defaults to the session's ``spark.flowsift.maxCollectedRows``.
    """
    hint = f"; raise {COLLECTED_ROWS_SETTING}" if limit is None else ""
    if limit is None:
        limit = int(
            frame.sparkSession.conf.get(COLLECTED_ROWS_SETTING, str(MAX_COLLECTED_ROWS))
        )
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitExceededError(f"Expected at most {limit} {description}{hint}")
    return rows


@cache
def parse_schema(schema: str) -> tuple[StructType, pa.Schema]:
    """Parse a DDL string into Spark and Arrow schemas."""
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted parameters or summary statistics whose exact size is known to the optimizer."""
    spark_schema, arrow_schema = parse_schema(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), spark_schema
    )
