"""Shared DataFrame helpers for the corpus operators."""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, struct, unhex, xxhash64

from flowsift.operators.lookup import Lookup, join_lookups
from flowsift.runtime import apply_defaults, spread, task_count

Summary = TypeVar("Summary")
# The JVM and each Python worker hold several off-heap copies of a batch, so stay below Spark's 64 MB default.
TEXT_SPARK_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(6 * 2**20)}
_FAN_IN = 16


def prepare_text_scan(docs: DataFrame) -> DataFrame:
    """Apply :data:`TEXT_SPARK_DEFAULTS` to unset session configs and distribute the documents across all cores."""
    apply_defaults(docs.sparkSession, TEXT_SPARK_DEFAULTS)
    return spread(docs, "doc_id")


def wrap_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that ``extra_columns`` can be added without name collisions."""
    return df.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )


def unwrap_rows(df: DataFrame, **outputs: Column) -> DataFrame:
    """Undo :func:`wrap_rows`. Each output replaces the column of the same name, or is appended if there is none."""
    input_names = [
        name.lower() if name.lower() in outputs else name
        for name in df.schema["row"].dataType.names
    ]
    columns = {name: col("row").getField(name) for name in input_names} | outputs
    return df.select(*[column.alias(name) for name, column in columns.items()])


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join to ``lookup_df`` (one row per ``key``), broadcasting it if small and salting hot keys otherwise."""
    return join_lookups(df, Lookup.of(lookup_df, key), salt_by=salt_by)


def digest(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough to use as a key across trillions of rows."""
    return unhex(
        concat(
            *[lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (1, 2)]
        )
    )


class _PickledByValue:
    def __init__(self, value: Any):
        self.payload = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple[Callable[[bytes], Any], tuple[bytes]]:
        return pickle.loads, (self.payload,)


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors do not need the package installed.

    Each Python worker deserialises it once and caches it across tasks.
    """
    return spark.sparkContext.broadcast(_PickledByValue(value))


def reduce_partitions(
    df: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary:
    """Summarise each partition as plain arrays of bounded size, then merge the summaries with a tree reduction.

    Given no batches, ``summarise`` must return the identity for ``merge``; this is also the result for empty input.
    Merging runs in the Arrow workers, because an RDD's ``treeAggregate`` would leave a second set of Python processes
    on every executor.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"summary": [pickle.dumps(summarise(batches))]})

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            pickle.loads(payload.as_py())
            for batch in batches
            for payload in batch["summary"]
        )
        if (first := next(partials, None)) is not None:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge, partials, first))]}
            )

    summaries = df.mapInArrow(summarise_partition, "summary binary")
    n_tasks = max(task_count(df.sparkSession), 2)
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / _FAN_IN)
        summaries = summaries.repartition(n_tasks).mapInArrow(
            merge_summaries, summaries.schema
        )
    rows = summaries.collect()
    return pickle.loads(rows[0].summary) if rows else summarise(iter(()))
