"""Test monitoring edge cases: malformed JSON, short or missing logs, gaps between days and skipped clock hours."""

from datetime import date

import pytest

from flowsift.operators import drift, prediction_log
from flowsift.plans import monitoring, monitoring_sql
from flowsift.runtime import create_small_table
from flowsift.schema import PREDICTION_LOG_SCHEMA
from tests.builders import (
    INF,
    MODEL_TABLES,
    NAN,
    add_rows,
    link_tables,
    make_log_row,
    collect_sorted_rows,
)
from tests.comparison import assert_same_table, run_sql

# Synthetic JSON documents, most of them intentionally invalid.
DOCUMENTS = {
    '{"a": 1, " A": -2.5e3, "gr\\u00f6\\u00dfe": 0.1, "big": 123456789012345678901234567890123456789012}': {
        "a": 1.0,
        " A": -2500.0,
        "größe": 0.1,
        "big": 1.2345678901234568e41,
    },
    '{"text": "12.5", "yes": true, "none": null, "list": [1], "inner": {"b": 1}, "huge": 1e999, "a": 3}': {
        "a": 3.0
    },
    '{"nan": NaN, "low": -Infinity, "a": 4}': {"a": 4.0},
    ' {"a": 1, "b": 2, "a": 5, "b": "gone"}\n': {"a": 5.0},
    '{"a": 1, "b": 2': {},
    '{"a": 1} {"b": 2}': {},
    '{"a": 1}, {"b": 2}]': {},
    '{"a": 1}]': {},
    '[{"a": 1}]': {},
    "{'a': 1}": {},
    "{}": {},
    "": {},
    None: {},
}


def test_extracts_only_finite_numbers_from_valid_json_objects(spark):
    requests_df = create_small_table(
        spark, enumerate(DOCUMENTS), "no int, features_json string"
    )
    expected = [
        (i, *item)
        for i, features in enumerate(DOCUMENTS.values())
        for item in features.items()
    ]
    assert collect_sorted_rows(
        prediction_log.explode_logged_features(requests_df)
    ) == sorted(expected)


def test_detects_drift_for_disjoint_but_not_identical_samples(spark):
    def make_value_counts(shift):
        rows = [
            (name, float(x + offset), 2)
            for name, offset in (("same", 0), ("moved", shift))
            for x in range(10)
        ]
        rows += [("constant", 1.0, 20), ("scarce", 1.0, 9)]
        return create_small_table(spark, rows, "feature string, value double, n bigint")

    aligned_df = drift.align_value_counts(make_value_counts(0), make_value_counts(100))
    assert collect_sorted_rows(
        drift.population_stability(aligned_df), "feature", "psi", "severity"
    ) == [
        ("constant", 0.0, "LOW"),
        ("moved", pytest.approx(36.841361), "HIGH"),
        ("same", 0.0, "LOW"),
    ]
    assert collect_sorted_rows(
        drift.kolmogorov_smirnov(aligned_df), "feature", "ks_stat", "ks_p"
    ) == [
        ("constant", 0.0, 1.0),
        ("moved", 1.0, 0.0),
        ("same", 0.0, 1.0),
    ]


EDGE_CASE_LOG = [
    *(
        make_log_row(i, 2.5, label="Scan", confidence=NAN, latency_ms=INF)
        for i in range(4)
    ),
    *(
        make_log_row(i, 26.5, latency_ms=float(i), drift_warning=i % 2 == 0)
        for i in range(4, 14)
    ),
    make_log_row(4, 26.5, latency_ms=4.0, drift_warning=True),
    make_log_row(20, 2.4999, label="benign"),
    make_log_row(21, 90, prediction=None, label=None, confidence=None, latency_ms=None),
]
CASES = [
    (monitoring.dashboard_tables, monitoring_sql.DASHBOARD_PANELS),
    (monitoring.hourly_activity, monitoring_sql.HOURLY_ACTIVITY),
    (monitoring.accuracy_report, monitoring_sql.ACCURACY_CHECK),
    (monitoring.service_metrics, monitoring_sql.SERVICE_COUNTERS),
    (monitoring.log_tail, monitoring_sql.LATEST_REQUESTS),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize(
    "log", [EDGE_CASE_LOG, EDGE_CASE_LOG[4:14], []], ids=["odd", "one label", "empty"]
)
def test_jobs_match_sql_on_edge_case_logs(spark, tmp_path, log, job, sql):
    input_dir = add_rows(tmp_path, "prediction_log", PREDICTION_LOG_SCHEMA, log)
    assert_same_table(job(spark, input_dir).toArrow(), run_sql(sql, input_dir))


def test_alerts_compare_only_with_previous_calendar_day(spark, tmp_path, output):
    log = [
        make_log_row(1, 1),
        make_log_row(2, 25, confidence=0.7, latency_ms=21.0),
        make_log_row(
            3, 73, confidence=0.1, latency_ms=500.0, label="Scan", drift_warning=True
        ),
    ]
    input_dir = add_rows(tmp_path, "prediction_log", PREDICTION_LOG_SCHEMA, log)
    days = collect_sorted_rows(
        monitoring.monitor_alerts(spark, input_dir, output.folder), "window_day"
    )
    assert days == [(date(2030, 3, day),) for day in (10, 11, 13)]
    assert output.read_report("alerts")["raised"] == {
        "2030-03-11": ["confidence_drop", "latency_spike"],
        "2030-03-13": ["attack_surge", "high_drift_rate"],
    }
    assert (
        monitoring.monitor_alerts(spark, input_dir, hours=6)
        .filter("confidence_drop OR window_start IS NULL")
        .isEmpty()
    )


def test_report_status_explains_empty_result(spark, data_dir, tmp_path, output):
    input_dir = link_tables(tmp_path, data_dir, *MODEL_TABLES)

    def get_report_statuses(**options):
        assert monitoring.drift_report(
            spark, input_dir, output.folder, **options
        ).isEmpty()
        assert monitoring.accuracy_report(spark, input_dir, output.folder).isEmpty()
        return (
            output.read_report("drift")["status"],
            output.read_report("accuracy")["status"],
        )

    assert get_report_statuses() == ("log_missing", "log_missing")
    add_rows(tmp_path, "prediction_log", PREDICTION_LOG_SCHEMA, [])
    assert get_report_statuses(version="v7") == ("baseline_missing", "log_empty")
    add_rows(
        tmp_path, "prediction_log", PREDICTION_LOG_SCHEMA, [make_log_row(1, 1)] * 200
    )
    assert get_report_statuses() == ("too_few_requests", "too_few_recent_rows")
    assert get_report_statuses(min_requests=1) == (
        "too_few_values",
        "too_few_recent_rows",
    )
    assert len(list((tmp_path / "out/drift").glob("*.json"))) == 4


@pytest.mark.parametrize("hours", [0, 169])
def test_dashboard_window_is_limited_to_a_week(spark, data_dir, hours):
    with pytest.raises(ValueError, match="1 to 168"):
        monitoring.dashboard_tables(spark, data_dir, hours=hours)
