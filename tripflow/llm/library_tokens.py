"""Token ids from the ``tokenizers`` library, looked up word by word.

The library spends most of its time on words it has seen before. Here each
Python worker keeps the ids of words and of their pieces, and asks the library
only for new ones. Ids are exactly those of encoding the whole text: a space
before a visible character always begins a new piece, and a text with runs of
white space, where that doesn't hold, is encoded whole.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from itertools import islice

from tokenizers import Tokenizer

from tripflow.llm.bpe_model import byte_letters

WORDS_KEPT = 500_000
# Of these, so many stay after a task that has other work to follow it.
COMMON_WORDS = 100_000
# Signs that follow a word without joining it. No apostrophe: 's is a piece.
MARKS = ".,;:!?*#$%&|"


class WordIds(dict):
    """From a word, standing after a space, to its ids as unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.normalizer = self.tokenizer.normalizer
        self.lowers = bool(self.normalizer) and self.normalizer.normalize_str("A") == "a"
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")
        self.space = " " if len(split[0][0]) == 2 else ""
        self.letters = dict(enumerate(byte_letters()))
        self.words: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace():
            raise ValueError("part of a run of white space")
        stem = chunk.rstrip(MARKS)
        ids = self.words.get(stem)
        if ids is None:
            word = self.normalize(stem)
            ids = self.word(word) if word.isalpha() else None
        if ids is not None:
            ids += self.mark(chunk[len(stem) :])
        else:
            ids = self.whole(" " + chunk)
        if len(self) < WORDS_KEPT:
            self[chunk] = ids
        return ids

    def normalize(self, word: str) -> str:
        if not self.normalizer:
            return word
        if self.lowers and word.isascii():
            return word.lower()
        return self.normalizer.normalize_str(word)

    def word(self, word: str) -> bytes:
        """Ids of letters alone, which are one piece: only merging is left to do."""
        ids = self.words.get(word)
        if ids is None:
            piece = (self.space + word).encode().decode("latin-1").translate(self.letters)
            ids = array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()
            if len(self.words) < WORDS_KEPT:
                self.words[word] = ids
        return ids

    def mark(self, marks: str) -> bytes:
        ids = self.marks.get(marks)
        if ids is None:
            ids = self.whole(marks)
            if len(self.marks) < WORDS_KEPT:
                self.marks[marks] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids, four bytes each."""
        first, *rest = text.split(" ")
        try:
            return self.whole(first) + b"".join(map(self.__getitem__, rest))
        except ValueError:
            return self.whole(text)

    def forget_rare_words(self) -> None:
        """Keep the words that came first, which are mostly the common ones."""
        for words in (self, self.words):
            common = dict(islice(words.items(), COMMON_WORDS))
            words.clear()
            words.update(common)


@lru_cache(maxsize=2)
def word_ids(vocabulary: str) -> WordIds:
    """One lookup per Python worker, kept between tasks."""
    return WordIds(vocabulary)
