"""Column names and roles for the flow tables, and schemas for the scoring service's records."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

FLOW_ID = "flow_id"
TARGET = "attack"
# 0 for benign and 1 for malicious traffic. Never used as a feature, because it leaks the target.
ATTACK_FLAG = "label"
ADDRESS_COLUMNS = ("ipv4_src_addr", "ipv4_dst_addr")
SITE = "capture_site"
BENIGN = "Benign"
SEED = 42
# Metadata columns that jobs add to their output. They do not describe the flow, so downstream jobs drop them.
BOOKKEEPING_COLUMNS = (
    "file_id",
    "file_name",
    "line_no",
    "status",
    "copies",
    "draw_no",
    "is_synthetic",
    "stratified",
)

# The NetFlow measures of an export, in schema order.
MEASURES = (
    "l4_src_port",
    "l4_dst_port",
    "protocol",
    "l7_proto",
    "in_bytes",
    "in_pkts",
    "out_bytes",
    "out_pkts",
    "tcp_flags",
    "client_tcp_flags",
    "server_tcp_flags",
    "flow_duration_milliseconds",
    "duration_in",
    "duration_out",
    "min_ttl",
    "max_ttl",
    "longest_flow_pkt",
    "shortest_flow_pkt",
    "min_ip_pkt_len",
    "max_ip_pkt_len",
    "src_to_dst_second_bytes",
    "dst_to_src_second_bytes",
    "retransmitted_in_bytes",
    "retransmitted_in_pkts",
    "retransmitted_out_bytes",
    "retransmitted_out_pkts",
    "src_to_dst_avg_throughput",
    "dst_to_src_avg_throughput",
    "num_pkts_up_to_128_bytes",
    "num_pkts_128_to_256_bytes",
    "num_pkts_256_to_512_bytes",
    "num_pkts_512_to_1024_bytes",
    "num_pkts_1024_to_1514_bytes",
    "tcp_win_max_in",
    "tcp_win_max_out",
    "icmp_type",
    "icmp_ipv4_type",
    "dns_query_id",
    "dns_query_type",
    "dns_ttl_answer",
    "ftp_command_ret_code",
)
EXPORT_COLUMNS = (*ADDRESS_COLUMNS, *MEASURES, ATTACK_FLAG, TARGET, SITE)
NUMERIC_EXPORT_COLUMNS = (*MEASURES, ATTACK_FLAG)

# Candidate names for an export's target column, in priority order.
TARGET_CANDIDATES = ("Attack", "Label", "attack", "label", "target", "class", "Class")

REQUEST_SCHEMA = (
    "request_id string, received_at timestamp_ntz, endpoint string, payload string"
)
PREDICTION_LOG_SCHEMA = (
    "request_id string, logged_at timestamp_ntz, model_version string, prediction int, label string, "
    "confidence double, drift_warning boolean, latency_ms double, features_json string"
)


def _columns_of_type(frame: DataFrame, *data_types: type) -> list[str]:
    fields = [field for field in frame.schema if field.name != FLOW_ID]
    return [field.name for field in fields if isinstance(field.dataType, data_types)]


def content_columns(frame: DataFrame) -> list[str]:
    """Return all column names except the row key."""
    return [name for name in frame.columns if name != FLOW_ID]


def numeric_columns(frame: DataFrame) -> list[str]:
    """Return numeric column names in schema order, excluding the row key."""
    return _columns_of_type(frame, NumericType)


def integer_columns(frame: DataFrame) -> list[str]:
    """Return integer column names in schema order, excluding the row key."""
    return _columns_of_type(frame, IntegralType)


def floating_columns(frame: DataFrame) -> list[str]:
    """Return floating-point column names in schema order. These columns can hold NaN and infinity."""
    return _columns_of_type(frame, DoubleType, FloatType)


def text_columns(frame: DataFrame) -> list[str]:
    """Return string column names in schema order."""
    return _columns_of_type(frame, StringType)


def measure_columns(frame: DataFrame) -> list[str]:
    """Return the names of numeric columns usable as model features, in schema order."""
    return [
        name for name in numeric_columns(frame) if name not in (ATTACK_FLAG, TARGET)
    ]
