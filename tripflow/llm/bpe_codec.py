"""BPE encoding and decoding with a rank array per word.

For vocabularies that mark word ends and drop white space. A short word is
merged on two parallel lists, its parts and the ranks of neighbouring parts:
find the smallest rank, join the two parts at that boundary, refresh the ranks
beside it, repeat. Words longer than ``LONG_WORD`` symbols use the heap of
``heap_merge`` instead, whose cost doesn't grow with the square of the length.

Each Python worker remembers the words it has encoded, up to ``WORDS_KEPT``;
later new words are encoded each time they occur.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tripflow.llm.batches import id_and_text, id_type, slices
from tripflow.llm.bpe_model import PAIR_BITS, BpeModel
from tripflow.llm.heap_merge import GONE, merge_with_heap

LONG_WORD = 200
WORDS_KEPT = 600_000
NO_MERGE = 1 << 60
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


class WordEncoder(dict):
    """From a word between white space, as bytes, to its packed token ids."""

    def __init__(self, vocabulary: str):
        self.model = BpeModel(vocabulary)
        self.words = regex.compile(WORD_PATTERN)

    def __missing__(self, chunk: bytes) -> bytes:
        ids = array("I")
        for part in self.model.split_special(chunk.decode()):
            if part in self.model.special:
                ids.append(self.model.special[part])
            else:
                for word in self.model.pieces(self.words, part, self.normalize):
                    ids.extend(self.merge(self.model.symbols(word)))
        packed = ids.tobytes()
        if len(self) < WORDS_KEPT:
            self[chunk] = packed
        return packed

    @staticmethod
    def normalize(text: str) -> str:
        """Composed form, lower case letter by letter (no final-sigma rule)."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def merge(self, parts: list[int]) -> list[int]:
        rank_of, merged = self.model.pair_rank, self.model.merged
        if len(parts) > LONG_WORD:
            merge_with_heap(parts, rank_of, merged)
            return [part for part in parts if part != GONE]

        def rank(i: int) -> int:
            return rank_of.get(parts[i] << PAIR_BITS | parts[i + 1], NO_MERGE)

        ranks = [rank(i) for i in range(len(parts) - 1)]
        while ranks and (lowest := min(ranks)) != NO_MERGE:
            i = ranks.index(lowest)
            parts[i] = merged[lowest]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(i - 1)
            if i < len(ranks):
                ranks[i] = rank(i)
        return parts

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.encode().split())), np.uint32)


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    return WordEncoder(vocabulary)


def encode_and_decode(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``ids`` (array of token ids) and ``decoded`` text per document.

    ``vocabulary`` is the tokenizer file's text. ``decoded`` joins the tokens'
    own strings with spaces, as the vocabulary has no decoder; special tokens
    are kept. An empty or NULL text gives no ids and an empty string. Repeated
    rows are encoded like any other; row count and order don't matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        token = words.model.token
        for keys, texts in slices(batches):
            encoded = [words.encode(text) for text in texts]
            ends = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
            flat = np.concatenate(encoded).astype(np.int32)
            decoded = [" ".join(map(token.__getitem__, ids.tolist())) for ids in encoded]
            yield pa.RecordBatch.from_arrays(
                [keys, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, f"doc_id {id_type(docs, id_col)}, ids array<int>, decoded string"
    )
