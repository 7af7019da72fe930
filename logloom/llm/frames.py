"""Adding computed columns to a frame without touching the columns it has."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_results(df: DataFrame, text: str, compute: Callable[[pa.Array], pa.Array], kind: StructType, name: str) -> DataFrame:
    """``df`` with a struct column ``name`` that ``compute`` makes from the Arrow column ``text``."""
    place = df.columns.index(text)

    def run(batches):
        for batch in batches:
            out = compute(batch.column(place))
            yield pa.RecordBatch.from_arrays([*batch.columns, out], [*batch.schema.names, name])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(name, kind)]))
