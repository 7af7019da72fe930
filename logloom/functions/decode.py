"""Decode topic payloads into typed log rows.

The transform is the stream job's: payload bytes become text, the text is
parsed as JSON against the fixed wire schema (permissive, so bad input gives
nulls instead of errors), the struct is flattened into columns, and the epoch
seconds become a whole-second timestamp. Every message yields exactly one row.
All of it is built-in expressions, so it runs inside the JVM with no Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from logloom.schema import WIRE_SCHEMA

# Epoch seconds of 1900-01-01T00:00:00Z and 10000-01-01T00:00:00Z: decoded
# times must fall in years 1900 to 9999.
MIN_EPOCH_SECONDS = -2208988800
END_EPOCH_SECONDS = 253402300800

# JSON white space, which may trail the closing brace of an object.
_JSON_SPACE = " \t\n\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: str | Column = "value") -> Column:
    """Payload bytes as UTF-8 text; invalid byte sequences become U+FFFD.

    A cast alone would keep invalid bytes and let the JSON reader reject the
    whole message; decoding with replacement never fails.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def ends_as_object(text: Column) -> Column:
    """True when the text, less trailing JSON white space, ends with ``}``.

    The JSON reader stops after the first value, so ``{"a":1} junk`` would
    otherwise pass as an object.
    """
    return F.endswith(F.rtrim(text, F.lit(_JSON_SPACE)), F.lit("}"))


def parse_payload(text: str | Column, schema: StructType = WIRE_SCHEMA) -> Column:
    """JSON text to a struct of ``schema``; a text that is not one object gives nulls.

    Keys match exactly (case-sensitive), the last of repeated keys wins, unknown
    keys are dropped, a non-string value in a string field keeps its compact JSON
    text, and a value of the wrong type nulls only its own field.

    The JSON reader stops after the first value. So the text is read as the first
    element of an array whose second marks the end: anything that follows the
    object breaks the array or makes it longer.
    """
    closed = StructType([*schema.fields, StructField("#end", IntegerType())])
    text = _col(text)
    framed = F.when(ends_as_object(text), F.concat(F.lit("["), text, F.lit(',{"#end":1}]')))
    elements = F.from_json(framed, ArrayType(closed), {"allowSingleQuotes": "false"})

    def only_element(found: Column) -> Column:
        whole = (F.size(found) == 2) & (found[1]["#end"] == 1) & found[0].isNotNull()
        return F.when(whole, F.struct(*(found[0][f.name].alias(f.name) for f in schema.fields)))

    # A lambda variable keeps the parsed array from being parsed again for each field.
    return F.get(F.transform(F.array(elements), only_element), F.lit(0))


def epoch_to_timestamp(epoch: str | Column) -> Column:
    """Fractional epoch seconds to a whole-second timestamp, cut toward zero.

    NaN, infinities and instants outside years 1900-9999 give null rather than
    an error, so one bad message cannot stop a stream.
    """
    e = _col(epoch)
    in_range = (
        ~F.isnan(e)
        & (e > F.lit(float(MIN_EPOCH_SECONDS - 1)))
        & (e < F.lit(float(END_EPOCH_SECONDS)))
    )
    return F.timestamp_seconds(F.when(in_range, e.cast("long")))


def parse_once(df: DataFrame, parsed: Column, name: str, keep: Iterable[str] = ()) -> DataFrame:
    """``keep`` columns plus ``parsed`` as column ``name``, computed exactly once per row.

    A filter on a decoded field would otherwise be pushed below the projection
    by substituting the parse expression into it, so every row would be parsed
    again for each field the filter reads. A one-element ``explode`` is a
    boundary the optimizer does not push filters through; it yields exactly
    one row per input row.
    """
    return df.select(*keep, F.explode(F.array(parsed)).alias(name))


def flatten_struct(df: DataFrame, struct_col: str, keep: Iterable[str] = ()) -> DataFrame:
    """Lift a struct column's fields to top-level columns, in schema order."""
    return df.select(*keep, f"{struct_col}.*")


def decode_logs(
    df: DataFrame,
    value_col: str = "value",
    keep: Iterable[str] = (),
    schema: StructType = WIRE_SCHEMA,
    time_col: str = "event_time",
) -> DataFrame:
    """Envelopes to log rows: one row per input row, columns ``keep`` + schema.

    ``keep`` carries envelope columns (topic, partition, offset, ...) through for
    lineage. Works unchanged on streaming frames.
    """
    keep = list(keep)
    parsed = parse_once(df, parse_payload(payload_text(value_col), schema), "__data", keep)
    flat = flatten_struct(parsed, "__data", keep)
    return flat.withColumn(time_col, epoch_to_timestamp(time_col))
