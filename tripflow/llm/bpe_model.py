"""Reading a byte-level BPE vocabulary file, for the library's own merge loops."""

from __future__ import annotations

import json
import os
import unicodedata

import regex
from tokenizers import Tokenizer

PAIR_BITS = 32


def vocabulary_text(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``).

    The driver reads the file and sends its text with the tasks, so executors
    need no copy of it; a vocabulary is a few megabytes whatever the corpus.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BpeModel:
    """Symbols, merge ranks and special tokens of one vocabulary.

    ``pair_rank`` maps two neighbouring token ids, packed into one integer, to
    the rank of their merge; ``merged[rank]`` is the id of the joined token.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.inner = [ids[letter] for letter in letters]
        self.last = [ids[letter + end] for letter in letters]
        self.pair_rank: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, (left, right) in enumerate(model["merges"]):
            self.pair_rank[ids[left] << PAIR_BITS | ids[right]] = rank
            self.merged.append(ids[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {i: text for text, i in [*ids.items(), *self.special.items()]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.byte = {letter: b for b, letter in enumerate(letters)}
        self.library = Tokenizer.from_str(vocabulary)
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, longest_first)) + ")"
        ).split

    def symbols(self, word: bytes) -> list[int]:
        """The word's bytes as token ids; the last may carry the word-end mark."""
        found = [self.inner[b] for b in word]
        found[-1] = self.last[word[-1]]
        return found

    def pieces(self, pattern: regex.Pattern, text: str, normalize=str) -> list[bytes]:
        """The parts of ``text`` that are merged on their own, as bytes.

        ``regex`` and Python may know other new letters than the tables that
        the vocabulary's own library was built with, so that library cuts the
        few texts with code points unassigned in Python's tables.
        """
        if text.isascii() or not any(unicodedata.category(c) == "Cn" for c in text):
            return [piece.encode() for piece in pattern.findall(normalize(text))]
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        cut = self.library.pre_tokenizer.pre_tokenize_str(text)
        return [bytes(self.byte[letter] for letter in piece) for piece, _ in cut]
