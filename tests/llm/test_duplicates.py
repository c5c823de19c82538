"""Near-duplicate documents and vectors against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from tripflow.llm.components import connected_components
from tripflow.llm.line_templates import drop_recurring_lines, recurring_lines
from tripflow.llm.minhash import near_duplicates
from tripflow.llm.pivots import near_duplicate_vectors
from tripflow.llm.staging import Staging


def smallest_reachable(ids, linked) -> dict:
    """Component of each id, by visiting all pairs until nothing changes."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def shingle_set(text) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_documents_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "two words", "Two  WORDS", "two words more"]
    for _ in range(12):  # families of a text and copies with one to six words changed
        text = rng.choices(words, k=rng.choice([8, 40, 120]))
        for changes in range(7):
            copy = list(text)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [texts[-1]] * 30
    sets = [shingle_set(t) for t in texts]

    def linked(a, b):
        common = len(sets[a] & sets[b])
        return bool(common) and 100 * common >= 75 * len(sets[a] | sets[b])

    docs = spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string"
    )
    rows = near_duplicates(docs).collect()
    expected = smallest_reachable(range(len(texts)), linked)
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_duplicates(docs.where("false")).count() == 0


def test_vectors_find_nine_in_ten_links_and_none_below(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 32))
    vectors = np.repeat(centres, 10, axis=0) + 0.2 * rng.normal(size=(600, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32]
    rows += [(600 + i, v) for i, v in enumerate(odd)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=100)
    found = {r.vec_id: r for r in found.collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    links = np.array([found[i].n_links for i in range(600)])
    assert (links <= true).all() and links.sum() >= 0.9 * true.sum() > 0
    assert len(found) == 605
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(600, 605))


def test_vectors_of_one_large_group_are_linked(spark):
    rng = np.random.default_rng(4)
    near = rng.normal(size=64) + 0.3 * rng.normal(size=(6000, 64))
    vectors = np.concatenate([near, rng.normal(size=(12000, 64))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    links = {r.vec_id: r.n_links for r in found.collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert all(links[i] <= n for i, n in enumerate(true))
    assert sum(links.values()) >= 0.95 * true.sum() > 0


def test_components_of_chain_star_and_repeats(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 120)] + [(5, 5), (12, 11)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long"), Staging(spark, "chain"), "c").collect()
    assert {r.node: r.component for r in rows} == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 120)}


def test_recurring_lines_go_but_first_and_own_lines_stay(spark):
    passage = " ".join(f"passage{'abcdefghij'[i % 10]}{'abcdefghij'[i // 10]}" for i in range(60))
    rng = random.Random(3)
    own = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(12)]
    texts = [f"{own[i]}\nPage {i} of 99 printed by the server\nend{own[i][:9]}" for i in range(8)]
    texts += [f"{own[i]}\n{own[i][::-1]}\n{passage}" for i in (8, 9)] + [None, "", own[10], own[10]]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, leaf int")
    result = drop_recurring_lines(docs, dropped_col="dropped")
    rows = {r.doc_id: r for r in result.collect()}
    assert result.columns == ["doc_id", "text", "leaf", "dropped"]
    assert rows[0].text == texts[0] and rows[8].text == texts[8]
    assert all(rows[i].text == f"{own[i]}\nend{own[i][:9]}" and rows[i].dropped == [1] for i in range(1, 8))
    assert rows[9].text == f"{own[9]}\n{own[9][::-1]}"
    assert [rows[i].text for i in range(10, 14)] == texts[10:]
    assert drop_recurring_lines(docs.where("false")).count() == 0


def test_steps_of_line_search_dont_keep_earlier_tables(spark):
    class Recorder(Staging):
        def table(self, df, name):
            kept[name] = set(self._written)
            return super().table(df, name)

    kept = {}
    line = "these words stand at the end of every page"
    rng = random.Random(5)
    own = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(8)]
    docs = spark.createDataFrame(
        [(i, i, f"{text}\n{line}") for i, text in enumerate(own)], "row_key long, doc_id long, text string"
    )
    found = recurring_lines(docs, Recorder(spark, "line-search-test")).collect()
    assert sorted((r.row_key, r.dropped) for r in found) == [(i, [1]) for i in range(1, 8)]
    assert not kept["variants"] & {"lines", "busy-leaves"}
    assert kept["lines-elsewhere"] == {"matching-lines", "first-documents"}
    assert kept["recurring-templates"] == {"lines-elsewhere"}


def test_recurring_lines_go_from_short_documents_too(spark):
    rng = random.Random(5)

    def line(size):
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(size))

    passage, own = line(60), [line(40) for _ in range(3)]
    docs = spark.createDataFrame([(i, f"{t}\n{passage}") for i, t in enumerate(own)], "doc_id long, text string")
    rows = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert rows == {0: f"{own[0]}\n{passage}", 1: own[1], 2: own[2]}


def test_recurring_lines_with_equal_openings_and_lengths_go(spark):
    rng = random.Random(6)

    def line(size):
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(size))

    own = [line(40) for _ in range(19)]
    shared = [f"all rights reserved {line(9)}" for _ in range(3)]
    texts = [f"{own[i]}\n{shared[i % 3]}" for i in range(18)]
    texts.append(f"{own[18]}\n{shared[1].rsplit(' ', 1)[0]} otherwise")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert rows == {i: texts[i] if i < 3 else own[i] for i in range(19)}


def test_numbers_and_different_headings_stay(spark):
    rng = random.Random(7)

    def line(size):
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(size))

    footer = "Printed from the archive on day"
    texts = [
        f"How to make {line(1)}\n{line(30)}\n{i} {i * 7} {i * 9} {i * 31}\n{i * 13}\n17\nTotal {i} {i + 1}\n{footer} {i}"
        for i in range(12)
    ]
    docs = spark.createDataFrame([(i, t, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, _key string, _dropped int")
    rows = drop_recurring_lines(docs).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t if i == 0 else t.rsplit("\n", 1)[0] for i, t in enumerate(texts)}
    assert {r.doc_id: r._key for r in rows} == dict(enumerate(texts))


def test_lines_dropped_equal_a_plain_count(spark):
    """Without variable fields, a line goes if enough unlike documents have it."""
    rng = random.Random(12)

    def line(size):
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(size))

    pool = [line(rng.choice([1, 2, 6, 12, 55])) for _ in range(60)]
    texts = ["\n".join([line(90), *rng.sample(pool, rng.randint(0, 4)), line(90)]) for _ in range(120)]
    holders = {p: [i for i, t in enumerate(texts) if p in t.split("\n")] for p in pool}
    gone = {p for p, found in holders.items() if len(found) >= (2 if len(p.split()) >= 50 else 5)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert rows == {
        i: "\n".join(p for p in t.split("\n") if p not in gone or holders[p][0] == i) for i, t in enumerate(texts)
    }
