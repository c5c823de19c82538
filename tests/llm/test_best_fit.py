"""Packing whole documents: every id once, sequences gapless and few."""

from __future__ import annotations

import random

from tests.llm.test_tokens import TEXTS, WORDS, documents, encoded
from tripflow.llm.best_fit import best_fit_decreasing, pack_whole_documents
from tripflow.llm.bpe_model import vocabulary_text


def best_fit_by_search(lengths: list[int], room: int) -> list[int]:
    """The free space left in each bin when all bins are looked through."""
    free: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [space for space in free if space >= length]
        if fitting:
            free.remove(min(fitting))
        free.append((min(fitting) if fitting else room) - length)
    return sorted(free)


def test_best_fit_equals_a_search_through_all_bins():
    rng = random.Random(4)
    for _ in range(400):
        room = rng.randint(1, 70)
        lengths = [rng.randint(1, room) for _ in range(rng.randint(0, 60))]
        places, used = best_fit_decreasing(lengths, room), {}
        for (number, offset), length in sorted(zip(places, lengths)):
            assert offset == used.get(number, 0)
            used[number] = offset + length
        assert sorted(room - end for end in used.values()) == best_fit_by_search(lengths, room)


def test_only_long_documents_are_cut_and_every_id_is_placed_once(spark):
    rows = pack_whole_documents(documents(spark), vocabulary_text(WORDS), 1, length=64, group_tokens=2000).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.token_bytes))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(pieces) == len(TEXTS)
    for doc_id, ids in encoded(WORDS).items():
        parts = sorted(pieces[doc_id])
        assert b"".join(part for *_, part in parts) == b"".join(i.to_bytes(4, "little") for i in [*ids, 1])
        assert [(n, start) for n, start, _ in parts] == [(n, 64 * n) for n in range(len(parts))]
        assert all(len(part) == 4 * 64 for *_, part in parts[:-1])
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_little_padding_and_an_empty_table(spark):
    rng = random.Random(6)
    texts = ["cat " * rng.randint(1, 60) for _ in range(4000)]
    docs = documents(spark, texts)
    rows = pack_whole_documents(docs, vocabulary_text(WORDS), 1, length=64).collect()
    tokens = sum(r.length for r in rows)
    assert len({r.sequence_id for r in rows}) <= 1.05 * tokens / 64
    assert pack_whole_documents(docs.where("false"), vocabulary_text(WORDS), 1).count() == 0
