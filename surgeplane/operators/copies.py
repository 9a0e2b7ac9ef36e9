"""Dropping stored copies of a row.

The tables promise that rows sharing an identity (a report id, or a log
record's topic, partition and offset) are identical copies, so one of them
is kept by grouping on the row itself.  Every column but the floating-point
ones is a grouping key; those ride along as ``first`` values, because
grouping would turn -0.0 into 0.0.  With fixed-width buffers only, the
aggregate stays hash-based and combines on the map side (a ``first`` of a
string, as ``dropDuplicates`` on a subset would need, forces a sort-based
aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def drop_copies(df: DataFrame) -> DataFrame:
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    if not floats:
        return df.distinct()
    keys = [c for c in df.columns if c not in floats]
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in floats]).select(*df.columns)
