"""Snapshot-based storage for job output.

A table is replaced by writing a new snapshot to ``<folder>/<table>/<UTC time>/``. A snapshot is plain
Parquet and is committed by writing its manifest. As a result, a failed run leaves the last committed
snapshot in place, a job can read the table it is replacing, and previous output is never deleted.

A manifest may instead list ``parts``, which are partition folders from any snapshot. This lets an upsert
rewrite only the affected partitions, and lets a single pass over the input write several tables.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from flowsift.errors import MissingInputError
from flowsift.runtime import collect_bounded, concurrently, new_scratch_path
from flowsift.sources import files

MANIFEST = "_manifest.json"
_PART_COLUMN = "table_part"


def utc_now() -> datetime:
    """Return the current UTC time, as used in report timestamps."""
    return datetime.now(timezone.utc)


def _utc_timestamp() -> str:
    return utc_now().strftime("%Y%m%dT%H%M%S%fZ")


@dataclass(frozen=True)
class KnownPartitions:
    """A low-cardinality partition ``column`` and all its ``values``. Listing them avoids Spark's sort on write."""

    column: str
    values: tuple[str, ...]

    def write(self, frame: DataFrame, path: str) -> None:
        """Write one folder per value, using the same layout as ``partitionBy``."""

        def write_partition(value: str) -> None:
            frame.filter(col(self.column) == value).drop(self.column).write.parquet(
                f"{path}/{self.column}={value}"
            )

        concurrently(
            frame.sparkSession,
            *[partial(write_partition, value) for value in self.values],
        )


PartitionLayout = Sequence[str] | KnownPartitions
TRAIN_TEST_PARTITIONS = KnownPartitions("split", ("train", "test"))


class Output:
    """Read and write tables and reports under ``folder``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output folder."""
        return f"{self.folder}/{name}"

    @contextmanager
    def new_snapshot(self, name: str, **manifest: Any) -> Iterator[str]:
        """Yield a path to write to, and commit it as the current snapshot of ``name`` if the block succeeds."""
        path = self._next_path(name)
        yield path
        self._publish(path, manifest)

    def _next_path(self, name: str) -> str:
        return self.path(f"{name}/{_utc_timestamp()}")

    def _publish(self, path: str, manifest: Mapping[str, Any]) -> None:
        files.write_json(self.spark, f"{path}/{MANIFEST}", manifest)

    def snapshots(self, pattern: str) -> list[str]:
        """List committed snapshot paths for names matching ``pattern``, sorted by name and then oldest first."""
        manifests = files.glob_paths(self.spark, self.path(f"{pattern}/*/{MANIFEST}"))
        return [path.removesuffix(f"/{MANIFEST}") for path in manifests]

    def has(self, name: str) -> bool:
        """Return whether ``name`` has a committed snapshot."""
        return bool(self.snapshots(name))

    def current(self, name: str) -> tuple[str, dict[str, Any]]:
        """Return the path and manifest of the latest committed snapshot of ``name``."""
        snapshots = self.snapshots(name)
        if not snapshots:
            raise MissingInputError(f"Nothing has been written to {self.path(name)}")
        return snapshots[-1], files.read_json(self.spark, f"{snapshots[-1]}/{MANIFEST}")

    def write_table(
        self,
        name: str,
        frame: DataFrame,
        *,
        partition_by: PartitionLayout = (),
        recipe: str | None = None,
    ) -> DataFrame:
        """Replace a table and read it back. ``recipe`` is a cache key describing the inputs that produced it."""
        with self.new_snapshot(
            name, schema=frame.schema.jsonValue(), recipe=recipe
        ) as path:
            if isinstance(partition_by, KnownPartitions):
                partition_by.write(frame, path)
            else:
                frame.write.partitionBy(*partition_by).parquet(path)
        return self._read([path], frame.schema)

    def write_tables(
        self,
        name: str,
        frame: DataFrame,
        table_expr: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> list[DataFrame]:
        """Replace several tables in one pass, storing their data under ``name``, and read them back.

        ``table_expr`` evaluates to each row's destination table, and ``columns_by_table`` lists each table's columns.
        """
        with self.new_snapshot(name) as path:
            partitions = self._write_parts(
                frame.withColumn(_PART_COLUMN, expr(table_expr)), path
            )
        for table, columns in columns_by_table.items():
            parts = {table: partitions[table]} if table in partitions else {}
            self._publish(
                self._next_path(table),
                {"schema": frame.select(*columns).schema.jsonValue(), "parts": parts},
            )
        return [self.read_table(table) for table in columns_by_table]

    def update_table(
        self, name: str, updates: DataFrame, keys: Sequence[str], partition_expr: str
    ) -> None:
        """Upsert ``updates`` into a table, matching rows on ``keys``. The operation is idempotent.

        ``partition_expr`` must depend only on the keys. Each affected partition is rewritten as a single file.
        """
        parts = self.current(name)[1]["parts"] if self.has(name) else {}
        part_id = expr(f"hex(xxhash64({partition_expr}))")
        path = self._next_path(name)
        affected = [
            parts[p]
            for (p,) in collect_bounded(updates.select(part_id).distinct(), "parts")
            if p in parts
        ]
        existing = self._read(list(map(self.path, affected)), updates.schema)
        unchanged = existing.join(
            updates,
            [existing[key].eqNullSafe(updates[key]) for key in keys],
            "left_anti",
        )
        parts |= self._write_parts(
            unchanged.union(updates)
            .withColumn(_PART_COLUMN, part_id)
            .repartition(_PART_COLUMN),
            path,
        )
        self._publish(path, {"schema": updates.schema.jsonValue(), "parts": parts})

    def _write_parts(self, frame: DataFrame, path: str) -> dict[str, str]:
        """Write a snapshot's partitions and map each partition value to its path relative to the output folder."""
        frame.write.partitionBy(_PART_COLUMN).parquet(path)
        folders = files.glob_paths(self.spark, f"{path}/{_PART_COLUMN}=*")
        return {
            folder.rpartition("=")[2]: "/".join(folder.split("/")[-3:])
            for folder in folders
        }

    def read_table(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        path, manifest = self.current(name)
        paths = (
            list(map(self.path, manifest["parts"].values()))
            if "parts" in manifest
            else [path]
        )
        return self._read(paths, StructType.fromJson(manifest["schema"]))

    def _read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        table = self.spark.read.schema(schema).parquet(*paths)
        return table if table.columns == schema.names else table.select(*schema.names)

    def reuse_or_write(
        self,
        name: str,
        build: Callable[[], DataFrame],
        *,
        recipe: str,
        force: bool,
        partition_by: PartitionLayout = (),
    ) -> DataFrame:
        """Return the saved table if its ``recipe`` matches and ``force`` is false; otherwise build and write it."""
        if not force and self.has(name) and self.current(name)[1]["recipe"] == recipe:
            return self.read_table(name)
        return self.write_table(name, build(), partition_by=partition_by, recipe=recipe)

    def write_report(self, name: str, document: dict[str, Any]) -> None:
        """Write a timestamped JSON report under ``name``, retaining previous reports."""
        path = self.path(f"{name}/{_utc_timestamp()}.json")
        files.write_json(
            self.spark, path, {"created_at": utc_now().isoformat(), **document}
        )

    def read_report(self, name: str) -> dict[str, Any]:
        """Read the latest report under ``name``."""
        reports = files.glob_paths(self.spark, self.path(f"{name}/*.json"))
        if not reports:
            raise MissingInputError(f"No report has been written to {self.path(name)}")
        return files.read_json(self.spark, reports[-1])
