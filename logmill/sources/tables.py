"""Declared schemas of the raw line tables and lookup tables.

Schemas are declared, never inferred: streams need them, and it spares a
pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A raw line as a log shipper delivers it.
LINE_SCHEMA = (
    "line_id BIGINT, file_path STRING, line_no BIGINT, "
    "shipped_at TIMESTAMP, message STRING"
)

# A JSON log line collected by a dataset stream.
SERVER_LINE_SCHEMA = (
    "line_id BIGINT, file_path STRING, line_no BIGINT, dataset STRING, "
    "namespace STRING, shipped_at TIMESTAMP, message STRING"
)

# IPv4 ranges (unsigned 32-bit, both ends included) to a place.
GEO_RANGES_SCHEMA = (
    "ip_start BIGINT, ip_end BIGINT, country_name STRING, city_name STRING, "
    "lat DOUBLE, lon DOUBLE"
)

# Ordered user-agent rules: lowest priority is tried first.
AGENT_RULES_SCHEMA = "priority INT, attribute STRING, pattern STRING, value STRING"

SCHEMAS = {
    "access_lines": LINE_SCHEMA,
    "syslog_lines": LINE_SCHEMA,
    "app_lines": LINE_SCHEMA,
    "server_json_lines": SERVER_LINE_SCHEMA,
    "geo_ranges": GEO_RANGES_SCHEMA,
    "agent_rules": AGENT_RULES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the log tables in ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
