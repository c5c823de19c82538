"""Runs of repeated words against a search through all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripflow.llm.periodic_runs import collapsed, find_runs, periodic_runs
from tripflow.llm.queries import repetition_report


def runs_by_trial(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch of every period, without those that have a shorter one."""
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        at = period
        while at < n:
            start = at - period
            while at < n and words[at] == words[at - period]:
                at += 1
            length = at - start
            if length >= max(6, 4 * period) and not any(
                words[start + p : at] == words[start : at - p] for p in range(1, period)
            ):
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_words(rng: random.Random) -> list[int]:
    words: list[int] = []
    letters, size = rng.choice([1, 2, 3, 6]), rng.randint(0, 90)
    while len(words) < size:
        if words and rng.random() < 0.5:
            words += words[-rng.randint(1, 12) :] * rng.randint(1, 7)
        else:
            words.append(rng.randrange(letters))
    return words


def test_runs_equal_those_of_a_search_through_all_periods():
    rng = random.Random(1)
    numbers = np.random.default_rng(2).integers(0, 2**63, 10).astype(np.uint64)
    for _ in range(1500):
        words = random_words(rng)
        assert find_runs(numbers[np.array(words, int)]) == runs_by_trial(words), words


def test_a_long_text_of_one_period_is_one_run():
    words = np.arange(300_000, dtype=np.uint64) % np.uint64(7)
    assert find_runs(words) == [(0, 300_000, 7)]
    assert collapsed(list(range(300_000)), [(0, 300_000, 7)]) == list(range(7))


def test_odd_rows_and_columns(spark):
    texts = [None, "", " \n\t", "a", "x " * 6, "x " * 5, "go\u00a0on go\u00a0on " * 4, "end of a b a b\na b a b", "x " * 6]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs long")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    runs = {i: [tuple(run) for run in r.runs] for i, r in found.items()}
    assert runs == {
        0: [], 1: [], 2: [], 3: [], 4: [(0, 6, 1)], 5: [], 6: [(0, 8, 1)], 7: [(2, 8, 2)], 8: [(0, 6, 1)]
    }
    assert found[0].collapsed == "" and found[4].collapsed == "x" and found[7].collapsed == "end of a b"
    assert periodic_runs(docs.where("false")).count() == 0


def test_report_names_the_strongest_run(spark):
    text = "q " + "a b " * 5 + "c " * 6 + "d " * 6
    row = repetition_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 11, 6, 1, 6000)
    empty = repetition_report(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()
    assert (empty.n_runs, empty.start, empty.exponent_milli) == (0, None, None)
    assert empty.runs_sha256 == empty.collapsed_sha256 and empty.runs_sha256.startswith("e3b0c442")


def test_few_periods_are_refused():
    with pytest.raises(ValueError):
        find_runs(np.zeros(9, np.uint64), min_periods=3)
