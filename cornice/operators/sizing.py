"""Size-checked broadcasts for the small lookup sides of joins.

A lookup (alias vocabulary, dataset options, time-zone cells) is shipped to
every task only after its rows and bytes are checked against limits.  Past a
limit the DataFrame is returned unchanged, so the join shuffles both sides
instead of sending a large table to every executor.
"""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup, in rows and in bytes, that is broadcast.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 64 << 20
# Narrow tables of one row per file may have more rows.
MOST_FILES = 2_000_000

_LOCK = threading.Lock()
_CHECKED: dict[tuple[str, int, int, int], bool] = {}


def value_bytes(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes in memory; nulls count as their fixed part."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 16
    if isinstance(kind, T.StructType):
        return sum((value_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(8).cast("long"))
    if isinstance(kind, T.ArrayType):
        inner = F.aggregate(value, F.lit(16).cast("long"), lambda n, item: n + value_bytes(item, kind.elementType))
        return F.coalesce(inner, F.lit(16).cast("long"))
    if isinstance(kind, T.MapType):
        entries = T.ArrayType(T.StructType().add("key", kind.keyType).add("value", kind.valueType))
        return value_bytes(F.map_entries(value), entries)
    return F.lit(8).cast("long")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df`` itself.

    The check reads at most ``max_rows + 1`` rows and is remembered per
    plan, so the same lookup is measured once per application.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows, max_bytes)
    with _LOCK:
        small = _CHECKED.get(key)
    if small is None:
        size = sum((value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(16).cast("long"))
        rows, total = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
        small = rows <= max_rows and total <= max_bytes
        with _LOCK:
            _CHECKED[key] = small
    return F.broadcast(df) if small else df


def per_file(table: DataFrame) -> DataFrame:
    """A narrow table of one row per file, broadcast unless it is large.

    Rows dealt by file would put a very long file into a single task, so rows
    should meet what is known of their file where they are.
    """
    return broadcast_if_small(table, MOST_FILES)
