"""Column functions of the log pipeline; each works on batch and streaming frames."""

from logloom.functions.decode import (
    decode_logs,
    epoch_to_timestamp,
    flatten_struct,
    parse_payload,
    payload_text,
)

__all__ = [
    "decode_logs",
    "epoch_to_timestamp",
    "flatten_struct",
    "parse_payload",
    "payload_text",
]
