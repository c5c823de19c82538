"""Size-checked broadcast for the small side of a join.

Station lookups and per-file headers are small in practice, but nothing in the
data proves it. The helper stores the small side once, measures it, and only
then marks it for broadcast; beyond the bound the join stays a shuffle join,
where adaptive execution can still split skewed keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import shared_dir

# Upper bounds for broadcasting a measured table; bytes are those of its files.
MAX_BROADCAST_ROWS = 5_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def stored_bytes(df: DataFrame) -> int:
    """Size of the files behind a table that was just read."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Write ``df`` to a new folder, read it back, and broadcast it when within bounds.

    A cached table would be reused for later reads of the same input path, even
    after another program has replaced the files there; a stored one is not.
    """
    path = shared_dir(df.sparkSession, "lookups", uuid.uuid4().hex)
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    small = stored_bytes(stored) <= max_bytes and stored.count() <= max_rows
    return F.broadcast(stored) if small else stored
