"""Packing whole documents into as few training sequences as possible.

Only a document longer than a sequence is cut. Each task packs the documents it
reads, in groups, longest piece first: a piece goes into the fullest sequence that
still has room for it. A segment tree over the remaining capacities finds that
sequence in logarithmic time. A group fills about a thousand sequences, so the few
that stay half empty at its end hardly count; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tripflow.llm.batches import id_and_text, id_type, slices
from tripflow.llm.library_tokens import word_ids
from tripflow.operators.sizing import stored_bytes

SEQUENCE_LENGTH = 4096
GROUP_TOKENS = 6_000_000
# Tasks with less stored text than this are joined, as each leaves a sequence part empty.
TASK_BYTES = 8 * 1024 * 1024
PIECE_COLUMNS = (
    "piece int, start bigint, length bigint, token_bytes binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


class OpenBins:
    """Open bins by remaining capacity, from 1 to ``room``.

    A leaf of the segment tree counts the bins with one capacity, and an inner
    node those below it.
    """

    def __init__(self, room: int):
        self.leaves = 1 << room.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(room + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, number: int, capacity: int) -> None:
        if capacity:
            self.bins[capacity].append(number)
            self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (bin, capacity) of the least capacity from ``length`` on."""
        counts, node = self.counts, length + self.leaves
        if not counts[node]:
            while node > 1 and (node & 1 or not counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                if not counts[node]:
                    node += 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.bins[capacity].pop(), capacity


def best_fit_decreasing(lengths: list[int], room: int) -> list[tuple[int, int]]:
    """(bin, offset) for each length, all from 1 to ``room``; equal ones go in order."""
    places = [(0, 0)] * len(lengths)
    open_bins, used = OpenBins(room), 0
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_bins.take_tightest(lengths[item])
        if found is None:
            found, used = (used, room), used + 1
        number, capacity = found
        places[item] = (number, room - capacity)
        open_bins.add(number, capacity - lengths[item])
    return places


def pack_whole_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    group_tokens: int = GROUP_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of encoded documents with their places in sequences of ``length`` ids.

    Each document is encoded and ends with ``end_id``; an empty or NULL text is
    that id alone. A document of up to ``length`` ids is one piece; a longer one is
    cut into pieces of ``length`` ids and a rest. One row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``token_bytes`` (ids as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there. Offsets have no gaps. Repeated rows and
    rows without an id are packed like any other; an empty table gives no rows.
    """
    names = ["doc_id", *(column.split()[0] for column in PIECE_COLUMNS.split(", "))]

    def placed(group: list[tuple], key_type: pa.DataType, first: int) -> Iterator[pa.RecordBatch]:
        places = best_fit_decreasing([len(piece[3]) // 4 for piece in group], length)
        types = [key_type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for at in range(0, len(group), 1000):
            rows = [
                (key, piece, start, len(ids) // 4, ids, total, first + number, offset)
                for (key, piece, start, ids, total), (number, offset)
                in zip(group[at : at + 1000], places[at : at + 1000])
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary)
        end = np.uint32(end_id).tobytes()
        # Each task numbers its sequences in a range of its own.
        next_id = TaskContext.get().partitionId() << 40
        group: list[tuple] = []
        waiting, key_type = 0, None
        for keys, texts in slices(batches):
            key_type = keys.type
            for key, text in zip(keys.to_pylist(), texts):
                ids = words.encode(text) + end
                total = len(ids) // 4
                for piece, start in enumerate(range(0, total, length)):
                    group.append((key, piece, start, ids[4 * start : 4 * (start + length)], total))
                    waiting += len(group[-1][3]) // 4
                    if waiting >= group_tokens:
                        yield from placed(group, key_type, next_id)
                        next_id += len(group)
                        group, waiting = [], 0
        if group:
            yield from placed(group, key_type, next_id)

    tasks = max(1, stored_bytes(docs) // TASK_BYTES)
    return (
        id_and_text(docs, id_col, text_col)
        .coalesce(min(tasks, 2**31 - 1))
        .mapInArrow(run, f"doc_id {id_type(docs, id_col)}, {PIECE_COLUMNS}")
    )
