"""Joins of a large fact frame to a derived dimension.

A dimension derived from the data (per vendor, per country string) has no
size bound known in advance. We count its rows and bytes first (reading at
most ``max_rows + 1`` rows): below both limits
it is broadcast, so the large side is never shuffled and a hot key costs
nothing; above them we fall back to a shuffle join and let adaptive execution
split skewed partitions (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def _row_bytes(schema: T.StructType) -> Column:
    """Size of a row: its texts and nested values as they are, eight bytes for any other value."""
    total = F.lit(16 + 8 * len(schema.fields))
    for field in schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType)):
            total = total + F.coalesce(F.octet_length(F.col(f"`{field.name}`").cast("string")), F.lit(0))
    return total


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Return ``broadcast(df)`` when it holds at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df``."""
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), F.sum(_row_bytes(df.schema))).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``fact`` to a derived dimension, broadcasting it only after a size check."""
    return fact.join(broadcast_if_small(dim, max_rows), on=on, how=how)
