"""Small helpers for Arrow batches of (id, text)."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows handled at once, so that results of long texts stay small in memory.
ROWS = 256


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns that text operators read, NULL texts as empty ones."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[tuple[pa.Array, list[str]]]:
    """(ids, texts) of up to ``rows`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part.column(0), part.column(1).to_pylist()
    release_memory()


def id_type(docs: DataFrame, id_col: str) -> str:
    """The id column's type, for the schema of a result."""
    return docs.schema[id_col].dataType.simpleString()


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task that held much.

    Python workers live on for later tasks, and would keep it all that time.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
