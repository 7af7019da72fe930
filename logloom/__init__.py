"""logloom: application-log ingestion and analytics on Spark.

Messages arrive from a topic as envelopes (key, value, topic, partition, offset,
timestamp, timestampType). The library decodes their JSON payloads into typed
five-field log rows, stores them as Parquet with checkpointed progress,
registers the folders for SQL, and answers the operational and product
questions asked of those logs, all as DataFrame / SQL / Structured Streaming
plans.
"""

from logloom.schema import ENVELOPE_SCHEMA, LOG_COLUMNS, LOG_SCHEMA, WIRE_SCHEMA

__all__ = ["ENVELOPE_SCHEMA", "LOG_COLUMNS", "LOG_SCHEMA", "WIRE_SCHEMA"]
