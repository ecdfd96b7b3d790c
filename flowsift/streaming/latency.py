"""Rolling latency per model version, with streaming state bounded to each version's latest requests."""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flowsift.operators.monitoring import LATENCY_WINDOW
from flowsift.operators.prediction_log import HAS_LATENCY
from flowsift.schema import PREDICTION_LOG_SCHEMA
from flowsift.sources.output import Output
from flowsift.sources.tables import stream_table
from flowsift.streaming.runner import StreamRunner

__all__ = ["stream_rolling_latency"]

# Timestamps are passed as microseconds since this epoch to avoid time zone conversion.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_REQUEST_COLUMNS = ["micros", "request_id", "latency_ms"]
_STATE_SCHEMA = (
    "micros array<bigint>, request_id array<string>, latency_ms array<double>"
)
_METRICS_SCHEMA = (
    "model_version string, window_size int, first_micros bigint, last_micros bigint, avg_latency_ms double, "
    "p95_latency_ms double"
)


def _keep_latest_requests(
    batches: Iterable[pd.DataFrame], window_size: int
) -> Iterator[pd.DataFrame]:
    """Keep the latest ``window_size`` distinct requests per version, if any, loading one batch at a time."""
    latest = []
    for batch in batches:
        requests = pd.concat([*latest, batch]).drop_duplicates("request_id")
        latest = [
            requests.sort_values(["micros", "request_id"])
            .groupby("model_version")
            .tail(window_size)
        ]
    return iter(latest)


def rolling_latency(log: DataFrame, window_size: int = LATENCY_WINDOW) -> DataFrame:
    """Compute streaming updates to each model version's rolling latency metrics from the prediction log.

    Each task keeps only its latest requests before the shuffle, so a high-traffic version does not cause skew.
    Deduplication needs no extra state: a replayed request is either already in the window or too old to enter it.
    """

    def update_state(
        key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = (
            [pd.DataFrame(dict(zip(_REQUEST_COLUMNS, state.get), model_version=key[0]))]
            if state.exists
            else []
        )
        (window,) = _keep_latest_requests(
            [*previous, *_keep_latest_requests(batches, window_size)], window_size
        )
        micros, request_ids, latencies = (
            window[name].tolist() for name in _REQUEST_COLUMNS
        )
        state.update((micros, request_ids, latencies))
        yield pd.DataFrame(
            {
                "model_version": list(key),
                "window_size": len(latencies),
                "first_micros": micros[0],
                "last_micros": micros[-1],
                "avg_latency_ms": sum(latencies) / len(latencies),
                "p95_latency_ms": sorted(latencies)[len(latencies) * 95 // 100],
            }
        )

    micros_expr = f"bigint(CAST(CAST(logged_at - {_EPOCH} AS INTERVAL SECOND) AS decimal(24, 6)) * 1000000) AS micros"
    requests = log.where(HAS_LATENCY).selectExpr(
        "model_version", micros_expr, "request_id", "latency_ms"
    )
    metrics = (
        requests.mapInPandas(
            lambda batches: _keep_latest_requests(batches, window_size), requests.schema
        )
        .groupBy("model_version")
        .applyInPandasWithState(
            update_state,
            _METRICS_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return metrics.selectExpr(
        "model_version",
        "window_size",
        f"{_EPOCH} + first_micros * INTERVAL 1 MICROSECOND AS window_start",
        f"{_EPOCH} + last_micros * INTERVAL 1 MICROSECOND AS window_end",
        "avg_latency_ms",
        "p95_latency_ms",
    )


def stream_rolling_latency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window: int = LATENCY_WINDOW,
    follow: bool = False,
    interval_seconds: int = 10,
) -> DataFrame:
    """Upsert the mean and p95 latency of each model version's latest requests into ``rolling_latency``."""
    updates = rolling_latency(
        stream_table(spark, data_dir, "prediction_log", PREDICTION_LOG_SCHEMA), window
    )
    runner = StreamRunner(Output(spark, output_dir), follow, interval_seconds)
    return runner.keep_current(
        "rolling_latency", updates, ["model_version"], part="model_version"
    )
