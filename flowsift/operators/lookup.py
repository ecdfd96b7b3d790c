"""Left joins to lookup tables that may grow with the data, on join keys that may be heavily skewed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr

from flowsift.functions.sql import quoted
from flowsift.runtime import checkpoint, task_count
from flowsift.sources import files

MAX_BROADCAST_BYTES = 64 * 2**20
_FIELD_BYTES = 16


def row_size_sql(df: DataFrame) -> str:
    """Return a SQL expression that estimates a row's in-memory size in bytes, erring on the high side."""
    size_exprs = [f"{_FIELD_BYTES * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(
                f"coalesce(4L * octet_length(to_json({quoted(name)})), 0)"
            )
    return " + ".join(size_exprs)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key, and its estimated size in bytes."""

    table: DataFrame
    key: str
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame, key: str) -> "Lookup":
        """Checkpoint ``table`` and create a lookup with its estimated size."""
        return cls.measure(checkpoint(table), key)

    @classmethod
    def measure(cls, table: DataFrame, key: str) -> "Lookup":
        """Create a lookup from an already materialized table, estimating its size."""
        return cls(table, key, _estimate_table_bytes(table))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the table as Parquet to a new directory, along with its join key and size."""
        self.table.write.parquet(f"{path}/table")
        files.write_json(
            spark, f"{path}/lookup.json", {"key": self.key, "n_bytes": self.n_bytes}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Lookup":
        """Load a lookup written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/table"),
            **files.read_json(spark, f"{path}/lookup.json"),
        )


def _estimate_table_bytes(df: DataFrame) -> int:
    return df.selectExpr(f"coalesce(sum({row_size_sql(df)}), 0)").first()[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and hint a broadcast join if it is within the size limit, or a sort-merge join otherwise."""
    df = checkpoint(df)
    return (
        broadcast(df)
        if _estimate_table_bytes(df) <= MAX_BROADCAST_BYTES
        else df.hint("merge")
    )


def join_lookups(rows: DataFrame, *lookups: Lookup, salt_by: str) -> DataFrame:
    """Left join each lookup to ``rows``, leaving its columns null for unmatched keys.

    Small lookups are broadcast. Larger ones use a salted shuffle join that spreads each hot key over several tasks.
    The salt hashes ``salt_by``, an expression that distinguishes rows sharing a key, with the source partition ID.
    This also spreads exact duplicates, while keeping the salt deterministic across task retries.
    """
    joined_df = rows
    for lookup in lookups:
        if lookup.n_bytes <= MAX_BROADCAST_BYTES:
            joined_df = joined_df.join(broadcast(lookup.table), lookup.key, "left")
        else:
            joined_df = _salted_join(
                joined_df, lookup, _find_hot_keys(rows, lookup.key), salt_by
            )
    input_cols = rows.columns
    return joined_df.selectExpr(
        *map(
            quoted,
            input_cols + [name for name in joined_df.columns if name not in input_cols],
        )
    )


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys with more rows than an average task, and the number of salts each needs.

    There are always fewer such keys than tasks.
    """
    key_counts = rows.groupBy(col(quoted(key)).alias("_hot_key")).count()
    rows_per_task = key_counts.agg(
        F.sum("count") / task_count(rows.sparkSession)
    ).scalar()
    salt_counts = key_counts.select(
        "_hot_key", ceil(col("count") / rows_per_task).alias("_salts")
    )
    return checkpoint(salt_counts.filter("_salts > 1"))


def _salted_join(
    rows: DataFrame, lookup: Lookup, hot_keys: DataFrame, salt_by: str
) -> DataFrame:
    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(
            broadcast(hot_keys), expr(f"{quoted(lookup.key)} <=> _hot_key"), "left"
        )
        return joined_df.selectExpr("*", f"{salt_expr} AS _salt").drop(
            "_hot_key", "_salts"
        )

    salted_df = add_salt(
        rows, f"pmod(xxhash64({salt_by}, spark_partition_id()), coalesce(_salts, 1))"
    )
    replicated_lookup_df = add_salt(
        lookup.table, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_df.join(
        replicated_lookup_df.hint("merge"), [lookup.key, "_salt"], "left"
    ).drop("_salt")
