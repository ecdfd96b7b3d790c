"""Builders for small synthetic test tables."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from flowsift.runtime import parse_schema

NAN, INF = float("nan"), float("inf")
# Daylight saving time starts in New York on this date: clocks skip from 02:00 to 03:00.
BASE_DATE = datetime(2030, 3, 10)
MODEL_TABLES = ("model_versions", "forest_trees", "feature_baselines")
SCORE_SCHEMA = "sample_id long, model_name string, phase string, fold int, true_class int, probabilities array<double>"
TOY_SCHEMA = "flow_id bigint, in_bytes double, in_pkts double, noise double, constant bigint, label bigint, attack string"


def add_rows(
    data_dir: Path,
    table: str,
    schema: str,
    rows: Iterable[Sequence[Any] | Mapping[str, Any]],
) -> str:
    """Append rows to a table as a new Parquet file and return the data directory."""
    _, arrow_schema = parse_schema(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    temp_path = path / f"_{uuid.uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), temp_path)
    temp_path.rename(path / temp_path.name.removeprefix("_"))
    return str(data_dir)


def link_tables(data_dir: Path, source_dir: str, *tables: str) -> str:
    """Symlink tables from ``source_dir`` into ``data_dir`` and return ``data_dir``."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in tables:
        (data_dir / f"{table}.parquet").symlink_to(Path(source_dir, f"{table}.parquet"))
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_log_row(request_no: int, hours: float, **fields: Any) -> dict[str, Any]:
    """Build a prediction log row timestamped ``hours`` after :data:`BASE_DATE`."""
    defaults = {
        "model_version": "v1",
        "prediction": 0,
        "label": "Benign",
        "confidence": 0.9,
        "latency_ms": 10.0,
    }
    return {
        "request_id": f"r{request_no:05d}",
        "logged_at": BASE_DATE + timedelta(hours=hours),
        **defaults,
        **fields,
    }


def make_toy_flows(n_rows: int, seed: int) -> list[tuple]:
    """Generate :data:`TOY_SCHEMA` rows labelled from two features, with some null, non-finite and unlabelled data."""
    rows = []
    for flow_id, (size, packets, noise) in enumerate(
        np.random.default_rng(seed).random((n_rows, 3)).tolist(), 1
    ):
        attack = "Benign" if size < 0.6 else "Flood" if packets > 0.4 else "Scan"
        noise = {0: None, 1: NAN, 2: INF}.get(flow_id % 25, noise)
        labels = int(attack != "Benign"), attack if flow_id % 50 else None
        rows.append((flow_id, 1000 * size, packets, noise, 7, *labels))
    return rows
