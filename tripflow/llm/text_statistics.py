"""Statistics of a text that tell prose from junk, computed in one pass each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tripflow.llm.batches import id_and_text, id_type, slices

WHITE_SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "log_words", "word_length", "symbols_per_word", "bangs_per_word", "bars_per_word",
    "upper_share", "digit_share", "stops_per_word", "words_per_line", "dup_line_share",
    "repeat_share", "distinct_share", "top_word_share", "echo_share",
)
PRIME = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words inside runs of ``window`` words that occur twice or more."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    runs = np.zeros(count, np.uint64)
    for i in range(window):
        runs = runs * PRIME + words[i : i + count]
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    if len(times) == count:
        return 0
    starts = np.flatnonzero(times[which] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return int((np.cumsum(change) > 0).sum())


def text_statistics(text: str) -> tuple[list[int], list[float]]:
    """The values of ``COUNTS`` and of ``FEATURES``; all zero without words.

    Words are separated by ASCII white space. A line counts as a duplicate when
    it has a word and equals an earlier line.
    """
    data = text.encode()
    byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in data.split()], np.uint64)
    n = len(words)
    if not n:
        return [0] * len(COUNTS), [0.0] * len(FEATURES)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    symbols = int(byte[list(SYMBOLS)].sum())
    word_chars = len(text) - int(byte[list(WHITE_SPACE.encode())].sum())
    duplicates, repeats = len(lines) - len(set(lines)), repeated_words(words)
    _, times = np.unique(words, return_counts=True)
    upper, lower = byte[65:91].sum(), byte[97:123].sum()
    features = [
        np.log(n), word_chars / n, symbols / n, byte[33] / n, byte[124] / n,
        upper / max(1, upper + lower), byte[48:58].sum() / word_chars, byte[46] / n,
        n / len(lines), duplicates / len(lines), repeats / n, len(times) / n,
        times.max() / n, (words[1:] == words[:-1]).sum() / n,
    ]
    return [n, word_chars, symbols, duplicates, repeats], [float(x) for x in features]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the columns of ``COUNTS`` and ``features`` for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in slices(batches):
            counts, features = zip(*map(text_statistics, texts))
            columns = [pa.array(column, pa.int64()) for column in zip(*counts)]
            yield pa.RecordBatch.from_arrays(
                [keys, *columns, pa.array(features, pa.list_(pa.float64()))],
                ["doc_id", *COUNTS, "features"],
            )

    counts = ", ".join(f"{name} bigint" for name in COUNTS)
    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, f"doc_id {id_type(docs, id_col)}, {counts}, features array<double>"
    )
