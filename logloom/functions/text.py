"""One form for spelling variants of a text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def canonical_text(s: pd.Series) -> pd.Series:
    """Unicode NFC, outer white space removed, full Unicode lower-casing."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


@F.pandas_udf(StringType())
def trimmed_text(s: pd.Series) -> pd.Series:
    """Unicode NFC without outer white space, in the given case."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip())
