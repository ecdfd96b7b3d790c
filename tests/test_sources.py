"""Test CSV export ingestion, job output and the CLI."""

import gzip
import json

import pytest

from flowsift import cli
from flowsift.errors import SizeLimitExceededError
from flowsift.runtime import (
    RollingState,
    collect_bounded,
    get_shared_folder,
    create_small_table,
)
from flowsift.sources import exports, files
from flowsift.sources.output import Output
from flowsift.sources.tables import read_table
from tests.builders import collect_sorted_rows

# Synthetic CSV export that includes malformed lines.
EXPORT_LINES = [
    ' Attack , IN_BYTES ,"note"',
    '"Scan, ""fast""", 1.5e3 ,x',
    "",
    ' Attack , IN_BYTES ,"note"',
    ',"1,204",',
    " padded ,inf," + '"' + 'long, ""quoted"" ' * 5000 + '"',
    "Scan,0x1B,",
    "Scan,1d,",
    "Scan,1e999,",
    'Scan,"-.5",',
    "too,few",
    "too,many,fields,here",
]
EXPECTED_PARSED_ROWS = [
    (2, "ok", 'Scan, "fast"', 1500.0),
    (5, "ok", None, None),
    (6, "ok", " padded ", None),
    (7, "ok", "Scan", None),
    (8, "ok", "Scan", None),
    (9, "ok", "Scan", None),
    (10, "ok", "Scan", -0.5),
    (11, "rejected", None, None),
    (12, "rejected", None, None),
]


def make_lines_df(spark, *file_contents):
    rows = [
        (file_id, line_no, line)
        for file_id, lines in enumerate(file_contents)
        for line_no, line in enumerate(lines, 1)
    ]
    return create_small_table(
        spark, rows, "file_id bigint, line_no bigint, line_text string"
    ).dropna()


def test_lines_are_numbered_across_splits(spark, tmp_path):
    content = "\n".join(str(i) for i in range(1, 2001))
    (tmp_path / "plain.csv").write_text(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content.encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines_df = exports.read_csv_folder(session, str(tmp_path))
    assert collect_sorted_rows(lines_df, "line_no", "line_text") == [
        (i, str(i)) for i in range(1, 2001) for _ in range(2)
    ]


def test_lines_without_a_header_are_rejected(spark):
    assert collect_sorted_rows(
        exports.parse_lines(make_lines_df(spark, [None, "1,2"])), "line_no", "status"
    ) == [(2, "rejected")]


def test_target_column_is_detected_by_name_then_by_cardinality(spark):
    named_target = ["class,Label", "a,1", "b, 1"]
    header_only = ["target"]
    inferred_target = ["n,f,one,kind,blank", "+1,NaN,x,a, ", "2,1,x,a ,"]
    summary_df = exports.describe_files(
        make_lines_df(spark, named_target, inferred_target, header_only)
    ).drop("column_name", "is_target")
    assert collect_sorted_rows(summary_df) == [
        (0, 1, "text", 2, None),
        (0, 2, "integer", 2, 2),
        (1, 1, "integer", 2, None),
        (1, 2, "float", 2, None),
        (1, 3, "text", 2, None),
        (1, 4, "text", 2, 2),
        (1, 5, "empty", 2, None),
        (2, 1, "empty", 0, 0),
    ]


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.write_table("numbers", spark.range(2))
    output.write_table(
        "numbers", output.read_table("numbers").selectExpr("id + 10 AS id")
    )
    with pytest.raises(Exception, match="broken"):
        output.write_table(
            "numbers",
            spark.range(2).selectExpr("if(id = 1, raise_error('broken'), id) AS id"),
        )
    assert collect_sorted_rows(output.read_table("numbers")) == [(10,), (11,)]


def test_rolling_checkpoints_are_cleaned_up(spark):
    pattern = f"{get_shared_folder(spark)}/rdd-*"
    existing_paths = set(files.glob_paths(spark, pattern))
    with RollingState(
        spark, spark.sparkContext.parallelize(range(3), 2), interval=2
    ) as state:
        for step in range(1, 8):
            state.advance(lambda x: 2 * x)
            assert state.rdd.collect() == [0, 2**step, 2 * 2**step]
            assert len(set(files.glob_paths(spark, pattern)) - existing_paths) <= 2
            state.rdd.unpersist(blocking=True)
    assert set(files.glob_paths(spark, pattern)) <= existing_paths


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(SizeLimitExceededError, match="at most 3 classes"):
        collect_bounded(spark.range(4), "classes", 3)


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return cli.main


def test_cli_reports_missing_table_and_unknown_option(command_line, tmp_path, capsys):
    assert command_line(["log_tail", "--data", str(tmp_path)]) == 1
    assert "prediction_log not found" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        command_line(["log_tail", "--data", str(tmp_path), "--set", "rows=5"])
    assert "known are: size" in capsys.readouterr().err
