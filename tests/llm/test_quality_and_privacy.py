"""Personal data, the quality classifier and the quality rules.

All addresses, numbers, tokens and junk lines here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from tripflow.llm import rule_anomalies
from tripflow.llm.personal_data import (
    all_spans,
    base_spans,
    find_personal_data,
    numbers,
    redact_personal_data,
    span_judge,
)
from tripflow.llm.quality_classifier import quality_scores
from tripflow.llm.rule_anomalies import rule_verdicts
from tripflow.llm.text_statistics import text_statistics

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_fixed_formats_equal_their_patterns():
    rng = random.Random(4)
    parts = ["a.b", "@", "x@y.z", ".", "..", "-", " ", "+", "1.2.3.4", "256", "010.", "4111 1111 1111 1111", "+49 (30) 12", "7", "٣", "é", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        expected = [
            [m.span() for m in re.finditer(pattern, text) if passes(kind, m.group())]
            for kind, pattern in PATTERNS.items()
        ]
        assert base_spans(text) == expected, text


def test_find_and_redact(spark):
    secret = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
    texts = [None, "", "nothing here", "mail me: jo@example.org or +1 555 010 9999", f'token = "{secret}" end', "a " * 50_000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert found[3].spans == "email:9:23,phone:27:42"
    assert found[4].spans == "secret:9:49"
    assert all(found[i].spans == "" for i in (0, 1, 2, 5))
    clean = {r.doc_id: r.text for r in redact_personal_data(docs).collect()}
    assert clean[3] == "mail me: [EMAIL] or [PHONE]" and clean[4] == 'token = "[SECRET]" end'
    assert [clean[i] for i in (0, 1, 2, 5)] == [texts[i] for i in (0, 1, 2, 5)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Good prose (label 1) and junk (label 0), then odd rows without a label."""
    rng = random.Random(6)
    words = ["river", "stone", "walks", "under", "the", "a", "bright", "morning", "carries", "old", "letters", "home"]
    rows = []
    for i in range(400):
        text = " ".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(6))
        if i % 4 == 0:
            text = " ".join(w + rng.choice(["###", "$$$", "|||", "%%%"]) for w in text.split())
        rows.append((i, text, int(i % 4 != 0)))
    rows += [(1000, None, None), (1001, "", None), (1002, "short text", None), (1003, "again and again " * 40, None)]
    docs = spark.createDataFrame([(i, t, 7) for i, t, _ in rows], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if q is not None], "doc_id long, quality int")
    return docs, labels


def test_classifier_on_held_out_rows(corpus):
    docs, labels = corpus
    scores = {r.doc_id: r.score for r in quality_scores(docs, labels.where("doc_id < 300")).collect()}
    assert len(scores) == 404 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.5) == (i % 4 != 0) for i in range(300, 400))
    assert {r.score for r in quality_scores(docs, labels.where("false")).collect()} == {0.5}
    assert quality_scores(docs.where("false"), labels).count() == 0


def test_rules_keep_good_rows_and_fail_junk(corpus):
    docs, labels = corpus
    rows = {r.doc_id: r for r in rule_verdicts(docs, labels).collect()}
    good = [rows[i].kept for i in range(400) if i % 4]
    junk = [rows[i].kept for i in range(0, 400, 4)]
    assert sum(good) >= 0.98 * len(good) and sum(junk) <= 0.1 * len(junk)
    assert all(rows[i].base_failed and not rows[i].kept for i in range(1000, 1004))
    assert (rows[1003].n_words, rows[1003].n_repeat_words, rows[1002].word_chars) == (120, 120, 9)
    assert rule_verdicts(docs.where("false"), labels).count() == 0


def test_every_good_document_shapes_the_forest(corpus):
    docs, labels = corpus
    found = {r.doc_id: r.path for r in rule_verdicts(docs, labels).collect()}
    texts = {r.doc_id: r.text for r in docs.where("doc_id < 400").collect()}
    rows = np.array([text_statistics(texts[i])[1] for i in range(400)])[:, rule_anomalies.RULES]
    good = rows[np.arange(400) % 4 != 0]
    trees = rule_anomalies.random_trees(rows.min(axis=0), rows.max(axis=0))

    def path(tree: int, row: np.ndarray) -> float:
        node, left = 0, good
        for depth in range(rule_anomalies.DEPTH):
            if len(left) <= 1:
                return depth
            f, cut = trees.feature[tree, node], trees.threshold[tree, node]
            left = left[(left[:, f] > cut) == (row[f] > cut)]
            node = 2 * node + 1 + int(row[f] > cut)
        n = len(left)
        return rule_anomalies.DEPTH + (rule_anomalies.expected_path(n) if n > 1 else 0)

    for i in range(0, 400, 9):
        expected = np.mean([path(tree, rows[i]) for tree in range(rule_anomalies.TREES)])
        assert found[i] == pytest.approx(expected, abs=0.00051)


def test_limit_loses_few_good_documents():
    path = np.array([1.0, 2.0, 3.0, 4.0])
    limit = rule_anomalies.shortest_good_path
    assert limit(path, np.array([0, 1, 1, 998]), np.array([5, 5, 5, 0])) == 4.0
    assert limit(path, np.array([0, 1, 2, 997]), np.array([5, 5, 5, 0])) == 3.0
    assert limit(path, np.array([1, 1, 1, 1]), np.zeros(4)) == -np.inf


def test_long_texts_full_of_digits_are_read_once():
    judge = span_judge()
    for text in ("1 2 " * 250_000 + "x", "12 3456a " * 100_000):
        start = time.process_time()
        assert all_spans(text, judge)[0][3] == []
        assert time.process_time() - start < 5
    text = "v2 (555) 123-4567, a12 345 678 90x, 12 3456789"
    assert [text[a:b] for a, b in numbers(text)] == ["(555) 123-4567", "12 3456789"]
