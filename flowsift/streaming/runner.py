"""Shared streaming utilities: deduplicated sources, exactly-once sinks and query execution."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flowsift.runtime import apply_defaults, cached, create_small_table
from flowsift.schema import PREDICTION_LOG_SCHEMA, REQUEST_SCHEMA
from flowsift.sources.output import Output
from flowsift.sources.tables import stream_table

BATCHES_PER_SUMMARY = 20
# Duplicates can arrive at any time, so the state retains every request ID. Use RocksDB to keep it off the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _stream_deduplicated(
    spark: SparkSession, data_dir: str, table: str, schema: str, where: str
) -> DataFrame:
    apply_defaults(spark, STATE_DEFAULTS)
    return (
        stream_table(spark, data_dir, table, schema)
        .filter(where)
        .dropDuplicates(["request_id"])
    )


def stream_new_requests(
    spark: SparkSession, data_dir: str, where: str = "true"
) -> DataFrame:
    """Stream scoring requests, deduplicated by request ID. There is no watermark, so late rows are kept."""
    return _stream_deduplicated(
        spark, data_dir, "predict_requests", REQUEST_SCHEMA, where
    )


def stream_new_log_rows(
    spark: SparkSession, data_dir: str, where: str = "true"
) -> DataFrame:
    """Stream the prediction log, deduplicated by request ID. There is no watermark, so late rows are kept."""
    return _stream_deduplicated(
        spark, data_dir, "prediction_log", PREDICTION_LOG_SCHEMA, where
    )


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one partition per micro-batch. Writes are idempotent, so retries add no duplicates.

    If ``summarise`` is set, it periodically compacts all rows into a summary. Reads start from the latest summary,
    so their cost does not grow with the age of the stream.
    """

    output: Output
    name: str
    schema: str
    summarise: Callable[[DataFrame], DataFrame] | None = None

    def append(self, rows: DataFrame, batch_no: int) -> None:
        """Append a micro-batch unless it has already been written."""
        self._write_once(f"batch-{batch_no:010d}", rows)
        if self.summarise and (batch_no + 1) % BATCHES_PER_SUMMARY == 0:
            self._write_once(
                f"batch-{batch_no:010d}_summary", self.summarise(self.read())
            )

    def _write_once(self, part: str, rows: DataFrame) -> None:
        if not self.output.has(f"{self.name}/{part}"):
            with self.output.new_snapshot(f"{self.name}/{part}") as path:
                rows.write.parquet(path)

    def read(self) -> DataFrame:
        """Read all committed batches, starting from the latest summary if there is one."""
        paths = self.output.snapshots(f"{self.name}/*")
        spark = self.output.spark
        if not paths:
            return create_small_table(spark, [], self.schema)
        start = max(
            (
                i
                for i, path in enumerate(paths)
                if path.split("/")[-2].endswith("_summary")
            ),
            default=0,
        )
        return spark.read.schema(self.schema).parquet(*paths[start:])


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query over the available data or, with ``follow``, on a fixed trigger interval until stopped."""

    output: Output
    follow: bool
    interval_seconds: int

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": f"{self.interval_seconds} seconds"}
            if self.follow
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", self.output.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def append_to(self, name: str, stream: DataFrame) -> DataFrame:
        """Append the stream exactly once to ``<name>.parquet``, and return that table."""
        path = self.output.path(f"{name}.parquet")
        self._run(stream.writeStream.format("parquet").option("path", path))
        return self.output.spark.read.schema(stream.schema).parquet(path)

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` with each micro-batch and its number. The batch is fully cached first, for safe reuse."""

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            with cached(batch_df):
                batch_df.count()
                handler(batch_df, batch_no)

        self._run(stream.writeStream.outputMode(mode).foreachBatch(process_batch))

    def keep_current(
        self, name: str, updates: DataFrame, keys: Sequence[str], part: str
    ) -> DataFrame:
        """Upsert each micro-batch into the table ``name`` on ``keys``; see :meth:`Output.update_table`."""
        self.each_batch(
            updates,
            lambda batch_df, _: self.output.update_table(name, batch_df, keys, part),
            "update",
        )
        if not self.output.has(name):
            self.output.update_table(
                name,
                create_small_table(self.output.spark, [], updates.schema.toDDL()),
                keys,
                part,
            )
        return self.output.read_table(name)
