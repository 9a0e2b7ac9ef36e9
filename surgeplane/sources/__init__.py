"""Sources and sinks: parquet tables and folders, and Kafka topics."""

from surgeplane.sources.tables import read_table, stream_table

__all__ = ["read_table", "stream_table"]
