"""Test that streams restarted with late and duplicate rows produce the same results as a batch run."""

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from flowsift.plans import monitoring_sql, serving_sql
from flowsift.plans.monitoring import hourly_activity, service_metrics
from flowsift.schema import PREDICTION_LOG_SCHEMA, REQUEST_SCHEMA
from flowsift.sources.output import Output
from flowsift.sources.tables import read_table
from flowsift.streaming import latency, monitoring, results_sql, runner, scoring, watch
from flowsift.streaming.runner import BatchTable
from tests.builders import (
    MODEL_TABLES,
    add_rows,
    link_tables,
    make_log_row,
    collect_sorted_rows,
)
from tests.comparison import assert_same_table, run_sql

REQUESTS = ("predict_requests", REQUEST_SCHEMA)
LOG = ("prediction_log", PREDICTION_LOG_SCHEMA)
RELOADS = (
    "model_reloads",
    "reload_id bigint, reloaded_at timestamp_ntz, model_version string",
)
CASES = [
    (scoring.stream_score_requests, REQUESTS, serving_sql.SINGLE_PREDICTIONS),
    (scoring.stream_drift_flags, REQUESTS, results_sql.DEVIATING_FEATURES),
    (monitoring.stream_log_append, LOG, monitoring_sql.DEDUPLICATED_LOG),
    (monitoring.stream_hourly_activity, LOG, monitoring_sql.HOURLY_ACTIVITY),
    (monitoring.stream_monitor_alerts, LOG, monitoring_sql.DAILY_ALERTS),
    (watch.stream_drift_watch, LOG, results_sql.DRIFT_MONITOR_ALERTS),
]


@pytest.mark.parametrize(
    ("job", "source", "sql"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_restart_with_late_and_duplicate_rows_matches_batch(
    spark, data_dir, tmp_path, output, job, source, sql
):
    input_dir = link_tables(tmp_path, data_dir, *MODEL_TABLES)
    rows = pq.read_table(f"{data_dir}/{source[0]}.parquet").to_pylist()
    for batch in (rows[len(rows) // 2 :: 2], rows):
        add_rows(tmp_path, *source, batch)
        result = job(spark, input_dir, output.folder)
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def test_drift_watch_matches_batch_after_history_compaction(
    spark, data_dir, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_SUMMARY", 2)
    input_dir = link_tables(tmp_path, data_dir, *MODEL_TABLES)
    rows = pq.read_table(f"{data_dir}/prediction_log.parquet").to_pylist()
    for batch in (rows[10:40], rows[40:-20], rows):
        result = watch.stream_drift_watch(
            spark, add_rows(tmp_path, *LOG, batch), output.folder
        )
    assert len(output.snapshots("outcomes/*_summary")) == 1
    assert_same_table(
        result.toArrow(), run_sql(results_sql.DRIFT_MONITOR_ALERTS, input_dir)
    )


def test_latency_window_keeps_only_the_latest_requests(spark, tmp_path, output):
    rows = [
        make_log_row(i, hours, latency_ms=float(i))
        for i, hours in enumerate([1, 2.5, 2.5, 3.5 + 1e-9, 2.75])
    ]
    for batch in (rows[:4], [rows[0], rows[3], rows[4]]):
        result = latency.stream_rolling_latency(
            spark, add_rows(tmp_path, *LOG, batch), output.folder, window=3
        )
    assert collect_sorted_rows(result) == [
        ("v1", 3, rows[2]["logged_at"], rows[3]["logged_at"], 3.0, 4.0)
    ]


def test_late_rows_update_hourly_aggregates_while_the_stream_runs(
    spark, tmp_path, output
):
    input_dir = add_rows(tmp_path, *LOG, [])

    def append_and_wait(rows, expected_count):
        add_rows(tmp_path, *LOG, rows)
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not stream_future.done():
            if output.has("hourly_activity"):
                if (
                    sum(
                        n
                        for (n,) in collect_sorted_rows(
                            output.read_table("hourly_activity"), "predictions"
                        )
                    )
                    == expected_count
                ):
                    return set(output.current("hourly_activity")[1]["parts"].values())
            time.sleep(0.3)

    with ThreadPoolExecutor(1) as pool:
        options = {"follow": True, "interval_seconds": 1}
        stream_future = pool.submit(
            monitoring.stream_hourly_activity,
            spark,
            input_dir,
            output.folder,
            **options,
        )
        try:
            partitions_before = append_and_wait(
                [make_log_row(1, 2.5), make_log_row(2, 5), make_log_row(3, 30)], 3
            )
            partitions_after = append_and_wait(
                [make_log_row(1, 2.5), make_log_row(4, 2.75, latency_ms=30.0)], 4
            )
            stored_rows = collect_sorted_rows(
                read_table(spark, output.folder, "hourly_activity")
            )
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert (
        stored_rows
        == collect_sorted_rows(stream_future.result())
        == collect_sorted_rows(hourly_activity(spark, input_dir))
        and len(stored_rows) == 3
    )
    assert (len(partitions_after), len(partitions_before & partitions_after)) == (2, 1)


def test_failed_drift_check_loses_no_rows(spark, data_dir, tmp_path, output):
    input_dir = add_rows(
        tmp_path, *LOG, [make_log_row(i, 1, label="Scan") for i in range(10)]
    )
    assert (
        collect_sorted_rows(
            watch.stream_drift_watch(spark, input_dir, output.folder),
            "n_requests",
            "raised",
        )
        == [(10, None)] * 3
    )
    assert "feature_baselines" in output.read_report("failed_checks")["error"]
    link_tables(tmp_path, data_dir, *MODEL_TABLES)
    add_rows(tmp_path, *LOG, [make_log_row(10, 1, label="Scan")])
    assert collect_sorted_rows(
        watch.stream_drift_watch(spark, input_dir, output.folder)
    ) == [
        ("concept_drift", 11, None, False),
        ("covariate_drift", 11, None, False),
        ("label_anomaly", 11, 0.0, True),
    ]
    assert collect_sorted_rows(
        BatchTable(output, "alert_log", watch.ALERT_SCHEMA).read()
    ) == [("label_anomaly", 11, 0.0, True)]


def test_batch_append_is_idempotent(spark, tmp_path):
    table = BatchTable(Output(spark, str(tmp_path)), "numbers", "id bigint")
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
