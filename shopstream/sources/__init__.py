"""Readers, stream sources and sinks."""

from shopstream.sources.sinks import (bulk_append, keyed_upsert, latest_version_path, rebuild_partitions,
                                      serving_scan, write_new_version)
from shopstream.sources.streams import cdc_source, log_ingest, table_stream, topic_sink, topic_source
from shopstream.sources.tables import (business_table_load, conform, read_table, table_path)

__all__ = ["bulk_append", "business_table_load", "cdc_source", "conform", "keyed_upsert",
           "latest_version_path", "log_ingest", "serving_scan",
           "read_table", "rebuild_partitions", "table_path", "table_stream", "topic_sink",
           "topic_source", "write_new_version"]
