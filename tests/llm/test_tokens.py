"""Tokens, token files and packing against the tokenizers library itself."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tripflow.llm.bpe_codec import encode_and_decode
from tripflow.llm.bpe_model import vocabulary_text
from tripflow.llm.packing import first_fit_decreasing, pack_documents
from tripflow.llm.token_counts import count_tokens
from tripflow.llm.token_files import read_token_files, write_token_files

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"
TEXTS = [
    None, "", " ", "\n\n", "a", "The cat's  hat,\tisn't HERE!!", "Ünïcödé ΣΑΣ straße İstanbul ﬁn",
    "日本語のテキスト 12345 ３", "x" * 5000, "no " * 3000, "<|endoftext|> in a text<|startoftext|>x",
    "é combining ‍ joiner 👩‍👩‍👧", "trailing space ", "  leading", "a\r\nb\x0bc\x1cd e f", "\x00 �",
    "same", "same",
]


def library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary_text(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def documents(spark, texts=TEXTS):
    """Ids from 0, and a column whose name the operators use themselves."""
    return spark.createDataFrame(
        [(i, text, -i) for i, text in enumerate(texts)], "doc_id long, text string, n_tokens long"
    ).repartition(3)


def encoded(name: str) -> dict[int, list[int]]:
    tokenizer = library(name)
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_codec_equals_library(spark):
    rows = encode_and_decode(documents(spark), vocabulary_text(WORDS)).collect()
    tokenizer = library(WORDS)
    assert {r.doc_id: r.ids for r in rows} == encoded(WORDS)
    assert all(r.decoded == tokenizer.decode(r.ids, skip_special_tokens=False) for r in rows)


def test_counts_equal_library(spark):
    rows = count_tokens(documents(spark), vocabulary_text(BYTES)).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(x) for i, x in encoded(BYTES).items()}
    assert {r.doc_id: r.n_bytes for r in rows} == {i: len((t or "").encode()) for i, t in enumerate(TEXTS)}


def test_token_files_round_trip(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(documents(spark), path, vocabulary_text(BYTES), end_id=0)
    start = 0
    rows = read_token_files(spark, path).orderBy("doc_id").collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.ids == encoded(BYTES)[row.doc_id] + [0]
        assert (row.start, row.n_tokens) == (start, len(row.ids))
        start += row.n_tokens


def test_packing_places_every_id_once(spark):
    rows = pack_documents(documents(spark), vocabulary_text(WORDS), 2, length=64, group_tokens=2000).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, r.token_bytes))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, ids in encoded(WORDS).items():
        found = b"".join(part for _, part in sorted(pieces[doc_id]))
        assert found == b"".join(i.to_bytes(4, "little") for i in [*ids, 2])
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_first_fit_decreasing_by_hand():
    assert first_fit_decreasing([3, 7, 5, 5, 2], 10) == [(0, 7), (0, 0), (1, 0), (1, 5), (2, 0)]
    assert first_fit_decreasing([], 10) == []


@pytest.mark.parametrize("operator", [encode_and_decode, count_tokens])
def test_empty_table(spark, operator):
    assert operator(documents(spark).where("false"), vocabulary_text(BYTES if operator is count_tokens else WORDS)).count() == 0
    assert pack_documents(documents(spark).where("false"), vocabulary_text(WORDS), 2).count() == 0
