"""Counting tokens without producing them.

Each merge of a byte-pair vocabulary removes one symbol, so a word's count is
its bytes less its merges; ``heap_merge`` counts those. Words are counted once
per Python worker and then looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tripflow.llm.batches import id_and_text, id_type, slices
from tripflow.llm.bpe_model import BpeModel
from tripflow.llm.heap_merge import merge_with_heap

WORDS_KEPT = 800_000
PIECE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class TokenCounter(dict):
    """From a word, standing after a space, to its number of tokens.

    A space before a visible character always begins a new piece, so a text
    may be cut there. A chunk that is empty or begins with white space comes
    from a run of white space, whose pieces depend on what follows: it has no
    count of its own, and the whole text is then counted in one go.
    """

    def __init__(self, vocabulary: str):
        self.model = BpeModel(vocabulary)
        self.pattern = regex.compile(PIECE_PATTERN)

    def __missing__(self, chunk: str) -> int:
        if not chunk or chunk[0].isspace():
            raise ValueError("part of a run of white space")
        count = self.count_pieces(" " + chunk)
        if len(self) < WORDS_KEPT:
            self[chunk] = count
        return count

    def count_pieces(self, text: str) -> int:
        total = 0
        for part in self.model.split_special(text):
            if part in self.model.special:
                total += 1
                continue
            for piece in self.model.pieces(self.pattern, part):
                symbols = self.model.symbols(piece)
                total += len(symbols) - merge_with_heap(
                    symbols, self.model.pair_rank, self.model.merged
                )
        return total

    def count(self, text: str) -> int:
        first, *rest = text.split(" ")
        try:
            return self.count_pieces(first) + sum(map(self.__getitem__, rest))
        except ValueError:
            return self.count_pieces(text)


@lru_cache(maxsize=2)
def counter(vocabulary: str) -> TokenCounter:
    """One counter per Python worker, kept between tasks."""
    return TokenCounter(vocabulary)


def count_tokens(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per document.

    For byte-level vocabularies that keep white space. A special token's string
    inside a text counts as one token. An empty or NULL text has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(vocabulary)
        for keys, texts in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [
                    keys,
                    pa.array([len(text.encode()) for text in texts], pa.int64()),
                    pa.array([tokens.count(text) for text in texts], pa.int64()),
                ],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, f"doc_id {id_type(docs, id_col)}, n_bytes bigint, n_tokens bigint"
    )
