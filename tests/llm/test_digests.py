"""Digest columns of the token jobs against values worked out with the tokenizers library."""

from __future__ import annotations

from hashlib import sha256
from struct import pack
from zlib import crc32

import pytest

from tests.llm.test_tokens import BYTES, TEXTS, WORDS, documents, library
from tripflow.llm import library_tokens, queries
from tripflow.llm.bpe_model import vocabulary_text

ROWS = [*TEXTS, "word " * 1024, "word " * 1023 + "word", "many words. " * 4000]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, ROWS).write.parquet(f"{path}/documents.parquet")
    return path


def ids_of(name: str) -> dict[int, list[int]]:
    tokenizer = library(name)
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(ROWS)}


def checksum(ids: list[int]) -> int:
    return crc32(pack(f"<{len(ids)}I", *ids))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_encoded_documents(spark, folder):
    decode = library(WORDS).decode
    expected = {
        (i, len(ids), digest(" ".join(map(str, ids))), digest(decode(ids, skip_special_tokens=False)))
        for i, ids in ids_of(WORDS).items()
    }
    got = [tuple(row)[:4] for row in queries.encoded_documents(spark, folder).collect()]
    assert len(got) == len(ROWS) and set(got) == expected


def test_token_files(spark, folder):
    expected, start = set(), 0
    for i, ids in sorted(ids_of(BYTES).items()):
        ids = [*ids, queries.FILE_END_ID]
        expected.add((i, start, len(ids), checksum(ids)))
        start += len(ids)
    rows = queries.token_files(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert len(rows) == len(ROWS) and set(map(tuple, rows)) == expected


def test_token_counts(spark, folder):
    expected = {
        (i, len((ROWS[i] or "").encode()), len(ids), len(ids) > 1024) for i, ids in ids_of(BYTES).items()
    }
    rows = queries.token_counts(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert len(rows) == len(ROWS) and set(map(tuple, rows)) == expected


def test_packed_documents(spark, folder):
    ids = {i: [*found, queries.SEQUENCE_END_ID] for i, found in ids_of(WORDS).items()}
    pieces = queries.packed_documents(spark, folder).collect()
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    for p in pieces:
        assert p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == checksum(ids[p.doc_id][p.start : p.start + p.length])
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 4096
    # All but one sequence are well filled.
    assert len(filled) <= sum(filled.values()) // 4096 + 2


def test_forgotten_words_get_the_same_ids_again(monkeypatch):
    monkeypatch.setattr(library_tokens, "COMMON_WORDS", 2)
    words = library_tokens.WordIds(vocabulary_text(WORDS))
    text = "Some words, some of them rare: quixotic zyzzyva."
    before = words.encode(text)
    words.forget_rare_words()
    assert len(words) == 2 and words.encode(text) == before
