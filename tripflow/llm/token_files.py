"""Token ids in Parquet files that can be read selectively.

One row per document: its id, its length and a list column with its token ids.
Rows are in ascending id order across and within files, so a reader finds a
document, or a range of them, from the page index without reading the rest, and
lengths can be read without the ids. Ids are dictionary-encoded where a row
group repeats them enough and delta-encoded otherwise; row groups and pages have
fixed sizes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import id_and_text, id_type, slices
from tripflow.llm.library_tokens import word_ids

# Version 2 pages hold integers as deltas where a dictionary doesn't pay.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 * 1024 * 1024),
    "parquet.page.size": str(256 * 1024),
    "parquet.page.row.count.limit": "2000",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text, append ``end_id`` and write the files to ``path``.

    Columns: ``doc_id``, ``n_tokens`` (with the end id), ``file_no`` and
    ``start_in_file`` (ids of the same file's earlier documents), ``ids``. An
    empty or NULL text gives the end id alone. Rows with equal ids are ordered
    by text; an empty table gives files without rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary)
        end = np.uint32(end_id).tobytes()
        file_no, start = TaskContext.get().partitionId(), 0
        for keys, texts in slices(batches):
            encoded = [words.encode(text) + end for text in texts]
            lengths = np.array([len(ids) // 4 for ids in encoded], np.int64)
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            ids = np.frombuffer(b"".join(encoded), np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    keys,
                    pa.array(lengths),
                    pa.array(np.full(len(texts), file_no, np.int32)),
                    pa.array(start + offsets[:-1]),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                ],
                ["doc_id", "n_tokens", "file_no", "start_in_file", "ids"],
            )
            start += int(offsets[-1])

    rows = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id")
    rows.sortWithinPartitions("doc_id", "text").mapInArrow(
        run,
        f"doc_id {id_type(docs, id_col)}, n_tokens bigint, file_no int, "
        "start_in_file bigint, ids array<int>",
    ).write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    Where each file starts follows from one row per file, which is what is
    added up in order and joined back.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("file_no").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "file_no", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("file_start")
    )
    return files.join(F.broadcast(starts), "file_no").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids"
    )


def with_checksum(tokens: DataFrame) -> DataFrame:
    """``ids`` replaced by ``ids_crc32``, the checksum of their little-endian bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(batch.num_columns - 1)
            flat = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            columns = [*batch.columns[:-1], pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "ids_crc32"])

    kept = tokens.drop("ids")
    fields = ", ".join(f"`{n}` {t}" for n, t in kept.dtypes)
    return tokens.select(*kept.columns, "ids").mapInArrow(run, f"{fields}, ids_crc32 bigint")
