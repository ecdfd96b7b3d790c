"""Read and parse raw CSV exports with per-file headers, represented as a table of file_id, line_no and line_text.

Spark's CSV reader assumes that all files share one column order and cannot report which line was malformed. Instead,
each header is parsed once into a small lookup table of flow column positions, which is joined to the lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowsift.errors import MissingInputError
from flowsift.functions.parsing import (
    FIELD_KINDS,
    ascii_lower,
    parse_csv_fields,
    parse_decimal,
    infer_field_kind,
)
from flowsift.functions.sql import name_at, string_array, with_expressions
from flowsift.operators.lookup import Lookup, join_lookups
from flowsift.operators.ordering import ranks
from flowsift.runtime import checkpoint, spread, stage
from flowsift.schema import (
    EXPORT_COLUMNS,
    NUMERIC_EXPORT_COLUMNS,
    FLOW_ID,
    TARGET_CANDIDATES,
)
from flowsift.sources import files
from flowsift.sources.tables import read_table

CSV_GLOB = "*.{csv,csv.gz,csv.bz2}"
# If no column has a known target name, use the first text column whose cardinality is in this range.
MIN_TARGET_CLASSES = 2
MAX_TARGET_CLASSES = 50
# Reserve this many flow ids per file, so that ids follow line order without requiring a line count.
MAX_LINES_PER_FILE = 2**36


def read_lines(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Read raw lines from the CSV files in ``csv_dir`` if given, otherwise from the ``flow_csv_lines`` table."""
    lines = (
        read_table(spark, data_dir, "flow_csv_lines")
        if csv_dir is None
        else read_csv_folder(spark, csv_dir)
    )
    return spread(lines, "file_id", "line_no")


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's CSV files as numbered lines, processing large files in parallel splits.

    ``file_id`` is a hash of ``file_name``, so it stays stable when new files arrive.
    """
    if not files.glob_paths(spark, f"{folder}/{CSV_GLOB}"):
        raise MissingInputError(f"No CSV files found in {folder}")
    lines = stage(
        spark.read.text(f"{folder}/{CSV_GLOB}").selectExpr(
            "_metadata.file_name",
            "_metadata.file_block_start",
            "concat(_metadata.file_block_start, ':', _metadata.file_name) AS split",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )
    splits = lines.groupBy("file_name", "file_block_start", "split").agg(
        expr("count(*) AS n"), expr("max(position) AS last_position")
    )
    offset = "sum(n) OVER (PARTITION BY file_name ORDER BY file_block_start) - last_position AS shift"
    return join_lookups(
        lines,
        Lookup.of(splits.selectExpr("split", offset), "split"),
        salt_by="position",
    ).selectExpr(
        "xxhash64(file_name) AS file_id",
        "position + shift AS line_no",
        "line_text",
        "file_name",
    )


def write_csv(frame: DataFrame, folder: str) -> None:
    """Write a flat DataFrame to a new folder as CSV with headers, using the quoting this module's parser expects."""
    frame.write.csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    names_expr = (
        f"transform({parse_csv_fields('line_text')}, name -> trim(name)) AS names"
    )
    return lines.filter("line_no = 1").selectExpr(
        "file_id", "line_text AS header", names_expr
    )


def _split_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join data lines to their file layout and split them into ``fields``; ``is_ok`` checks the field count."""
    joined = join_lookups(
        lines.filter("line_text != ''"),
        Lookup.of(layouts, "file_id"),
        salt_by="line_no",
    )
    # Exploding a one-element array makes Spark split each line once, not once per use of its fields.
    tokenized = joined.filter("NOT line_text <=> header").selectExpr(
        "*", f"explode(array({parse_csv_fields('line_text')})) AS fields"
    )
    return tokenized.selectExpr("*", "size(fields) <=> n_fields AS is_ok")


def parse_lines(
    lines: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS, preserve_ids: bool = True
) -> DataFrame:
    """Add ``status``, a flow_id and the typed ``columns`` to each data line; empty lines and headers are skipped.

    A line is 'rejected', with null flow columns, if its file has no header or its field count differs from the header's.
    Column names match case-insensitively in any order. Empty fields and invalid or non-finite numbers become null.
    With ``preserve_ids``, an existing flow_id is retained.
    """
    position_expr = f"int(array_position(transform(names, name -> {ascii_lower('name')}), wanted)) - 1"
    requested_columns = string_array([*columns, FLOW_ID])
    existing_id = (
        f"try_cast(get(fields, positions[{len(columns)}]) AS bigint)"
        if preserve_ids
        else "NULL"
    )
    layouts = ranks(checkpoint(_parse_headers(lines)), [], "file_id").selectExpr(
        "file_id",
        "header",
        "rank AS file_no",
        "size(names) AS n_fields",
        f"transform({requested_columns}, wanted -> {position_expr}) AS positions",
    )
    raw_flows = _split_lines(lines, layouts).selectExpr(
        *lines.columns,
        "if(is_ok, 'ok', 'rejected') AS status",
        f"coalesce({existing_id}, file_no * {MAX_LINES_PER_FILE} + line_no) AS {FLOW_ID}",
        *[
            f"if(is_ok, get(fields, positions[{index}]), NULL) AS {name}"
            for index, name in enumerate(columns)
        ],
    )
    casts = {
        name: (
            parse_decimal(name)
            if name in NUMERIC_EXPORT_COLUMNS
            else f"nullif({name}, '')"
        )
        for name in columns
    }
    return with_expressions(raw_flows, casts)


def describe_files(lines: DataFrame) -> DataFrame:
    """Profile each file's columns: inferred type, valid row count and whether the column is the target."""
    headers = checkpoint(_parse_headers(lines))
    layouts = headers.selectExpr("file_id", "header", "size(names) AS n_fields")
    cells = (
        _split_lines(lines, layouts)
        .filter("is_ok")
        .selectExpr("file_id", "posexplode(fields) AS (position, field)")
    )
    column_keys = ["file_id", "position"]
    column_stats = (
        cells.groupBy(*column_keys, "field")
        .count()
        .groupBy(*column_keys)
        .agg(
            expr(f"max({infer_field_kind('field')}) AS kind"),
            expr("sum(count) AS n_rows"),
            expr("count_if(field != '') AS n_values"),
        )
    )
    header_columns = headers.selectExpr(
        "file_id", "posexplode(names) AS (position, column_name)"
    )
    name_priority = (
        f"nullif(array_position({string_array(TARGET_CANDIDATES)}, column_name), 0)"
    )
    is_text = f"kind = {FIELD_KINDS.index('text')}"
    is_categorical = (
        f"{is_text} AND n_values BETWEEN {MIN_TARGET_CLASSES} AND {MAX_TARGET_CLASSES}"
    )
    candidates = (
        header_columns.join(column_stats, column_keys, "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"coalesce({name_priority}, if({is_categorical}, {len(TARGET_CANDIDATES) + 1}, NULL)) AS claim",
        )
    )
    is_top_ranked = "row_number() OVER (PARTITION BY file_id ORDER BY claim NULLS LAST, position) = 1"
    return candidates.selectExpr(
        "*", f"claim IS NOT NULL AND {is_top_ranked} AS is_target"
    ).selectExpr(
        "file_id",
        "position + 1 AS column_no",
        "column_name",
        f"{name_at(FIELD_KINDS, 'kind')} AS inferred_type",
        "n_rows",
        "is_target",
        "if(is_target, n_values, NULL) AS target_classes",
    )
