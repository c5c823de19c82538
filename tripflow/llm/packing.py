"""Packing documents into training sequences of a fixed length.

Documents are dealt to tasks at random, in a random order that is the same on
every attempt. A task fills groups of documents up to ``group_tokens`` ids and
packs each group on its own, longest piece first, into the first sequence with
room. A tournament tree over the sequences' free space finds that one in
logarithmic time. Only what is left of a document beyond full sequences has to
be packed, so a very long document is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import id_and_text, id_type, release_memory, slices
from tripflow.llm.library_tokens import word_ids

SEQUENCE_LENGTH = 4096
GROUP_TOKENS = 4_000_000
ORDER_SEED = 20240229
PIECE_COLUMNS = (
    "start bigint, length bigint, token_bytes binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


def first_fit_decreasing(lengths: list[int], room: int) -> list[tuple[int, int]]:
    """(bin, offset) for each length; no length exceeds ``room``.

    ``free`` is a tournament tree: a leaf holds a bin's free space and each
    inner node the larger of its two. Equal lengths go in their given order.
    """
    leaves = 1 << max(1, len(lengths) - 1).bit_length()
    free = [room] * (2 * leaves)
    places = [(0, 0)] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length, node = lengths[item], 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        places[item] = (node - leaves, room - free[node])
        free[node] -= length
        while node > 1:
            node //= 2
            larger = max(free[2 * node], free[2 * node + 1])
            if free[node] == larger:
                break
            free[node] = larger
    return places


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    group_tokens: int = GROUP_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of encoded documents with their places in sequences.

    Each document is encoded and ends with ``end_id``; an empty or NULL text is
    that id alone. One row per piece: ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``token_bytes`` (ids as little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Offsets have no gaps, and a sequence holds at most ``length`` ids. Repeated
    rows are packed like any other.
    """

    def pack(group: list[tuple], first: int) -> Iterator[pa.RecordBatch]:
        places = first_fit_decreasing([len(piece[2]) // 4 for piece in group], length)
        for at in range(0, len(group), 1000):
            rows = group[at : at + 1000]
            keys, starts, ids, totals = zip(*rows)
            bins, offsets = zip(*places[at : at + 1000])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, key_type[0]),
                    pa.array(starts, pa.int64()),
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array(totals, pa.int64()),
                    pa.array([first + b for b in bins], pa.int64()),
                    pa.array(offsets, pa.int64()),
                ],
                names,
            )

    names = ["doc_id", "start", "length", "token_bytes", "doc_tokens", "sequence_id", "offset"]
    key_type: list[pa.DataType] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary)
        end = np.uint32(end_id).tobytes()
        # Each task numbers its sequences in a range of its own.
        next_id = TaskContext.get().partitionId() << 40
        group: list[tuple] = []
        waiting = 0
        for keys, texts in slices(batches):
            key_type[:] = [keys.type]
            for key, text in zip(keys.to_pylist(), texts):
                ids = words.encode(text) + end
                for at in range(0, len(ids), 4 * length):
                    group.append((key, at // 4, ids[at : at + 4 * length], len(ids) // 4))
                    waiting += len(group[-1][2]) // 4
                    if waiting >= group_tokens:
                        yield from pack(group, next_id)
                        next_id += len(group)
                        group, waiting = [], 0
        if group:
            yield from pack(group, next_id)
        group = []
        words.forget_rare_words()
        release_memory()

    rows = id_and_text(docs, id_col, text_col)
    order = F.xxhash64(F.lit(ORDER_SEED), "doc_id", "text")
    dealt = rows.withColumn("_order", order).repartition("_order")
    return (
        dealt.sortWithinPartitions("_order", "doc_id")
        .select("doc_id", "text")
        .mapInArrow(run, f"doc_id {id_type(docs, id_col)}, {PIECE_COLUMNS}")
    )
