"""Batch and streaming readers for input tables.

``data_dir`` is a folder or a comma-separated list of folders, searched in order. A folder provides a table if it
contains the Parquet file or folder ``<table>.parquet``, or if it is the output folder of a job that wrote a table
of that name. This lets jobs read the output of upstream jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from flowsift.errors import MissingInputError
from flowsift.schema import BOOKKEEPING_COLUMNS
from flowsift.sources import files
from flowsift.sources.output import Output

MAX_FILES_PER_BATCH = 1000


def _split_data_dirs(data_dir: str) -> list[str]:
    return str(data_dir).split(",")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the first folder in ``data_dir`` that contains it."""
    for folder in _split_data_dirs(data_dir):
        if files.exists(spark, f"{folder}/{name}.parquet"):
            return spark.read.parquet(f"{folder}/{name}.parquet")
        upstream_output = Output(spark, folder)
        if upstream_output.has(name):
            return upstream_output.read_table(name).drop(*BOOKKEEPING_COLUMNS)
        if batch_paths := upstream_output.snapshots(f"{name}/*"):
            return spark.read.parquet(*batch_paths)
    raise MissingInputError(f"Table {name} not found in {data_dir}")


def read_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the train and test splits from an upstream job's ``sets``, falling back to flows and holdout_flows."""
    if any(Output(spark, folder).has("sets") for folder in _split_data_dirs(data_dir)):
        splits = read_table(spark, data_dir, "sets")
        return splits.filter("split = 'train'").drop("split"), splits.filter(
            "split = 'test'"
        ).drop("split")
    return read_table(spark, data_dir, "flows"), read_table(
        spark, data_dir, "holdout_flows"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read the file or folder ``<name>.parquet`` as a stream, limiting the number of files per micro-batch."""
    for folder in _split_data_dirs(data_dir):
        if files.exists(spark, f"{folder}/{name}.parquet"):
            reader = spark.readStream.schema(schema).option(
                "maxFilesPerTrigger", MAX_FILES_PER_BATCH
            )
            # The file source requires a folder or a glob; the braces turn a single file's path into a glob.
            is_folder = files.is_folder(spark, f"{folder}/{name}.parquet")
            return reader.parquet(
                f"{folder}/{name}.parquet"
                if is_folder
                else f"{folder}/{{{name}.parquet}}"
            )
    raise MissingInputError(f"Table {name} not found in {data_dir}")
