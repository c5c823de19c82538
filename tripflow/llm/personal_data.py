"""Personal data in texts: fixed formats, and candidates judged by boosted trees.

E-mail addresses, IP addresses, card and phone numbers in their standard formats
are always reported. Beyond them, generators with high recall propose spans that
may overlap: digit groups (phone, account and identity numbers in other formats)
and long strings of letters and digits (access tokens). Gradient-boosted trees
judge each by its format and the words before it; of overlapping spans the
likeliest stays.

No table labels such spans, so the trees learn from examples made up here: formats
of personal numbers and secrets against order numbers, dates, versions and the
like. The threshold is set on examples that the trees haven't seen.
"""

from __future__ import annotations

import random
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import ROWS, id_and_text, id_type, release_memory, slices
from tripflow.llm.trees import BoostedTrees, fit_boosted_trees

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "secret")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = regex.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++").match
# A run of digits either begins a match at its start or not at all.
IP = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}").finditer
CARD = regex.compile(r"[0-9](?:[ -]?[0-9])++").finditer
PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
DIGIT = regex.compile(r"[0-9]").search
# Digits with up to two signs between them; boundaries are checked afterwards, so
# that no digit is read twice.
NUMBER = regex.compile(r"[0-9](?:[ ().-]{0,2}+[0-9])++").finditer
GROUP_START = regex.compile(r"(?<![A-Za-z0-9])[0-9]").search
ALPHANUMERIC = regex.compile(r"[A-Za-z0-9]").match
MIN_NUMBER_DIGITS = 7
MIN_SECRET_LENGTH = 16
DIGIT_RUN = regex.compile(rf"(?<![A-Za-z0-9])[0-9]{{{MIN_NUMBER_DIGITS},}}+(?![A-Za-z0-9])").finditer
SECRET = regex.compile(rf"[A-Za-z0-9_+/=-]{{{MIN_SECRET_LENGTH},}}+").finditer
CONTEXT = 24
# Words before a span that speak for or against personal data, one feature each.
CONTEXT_WORDS = (
    ("token", "key", "secret", "password", "passwd", "pwd", "bearer", "credential"),
    ("phone", "tel", "call", "mobile", "fax", "contact"),
    ("ssn", "passport", "iban", "account", "card", "licence", "license", "social"),
    ("order", "invoice", "version", "isbn", "page", "price", "total", "date", "commit", "part"),
)
EXAMPLES = 6000
WANTED_PRECISION = 0.995

Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


NO_DIGITS = bytes(c for c in range(256) if c not in b"0123456789")


def digits_of(text: str) -> str:
    return text.encode().translate(None, NO_DIGITS).decode()


def emails(text: str) -> list[Span]:
    """Addresses around each @, leftmost first and without overlap."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        end = DOMAIN(text, at + 1) if start < at else None
        if end:
            found.append((start, end.end()))
        free = end.end() if end else at + 1
        at = text.find("@", free)
    return found


def base_spans(text: str) -> list[list[Span]]:
    """Spans of each of ``BASE_KINDS``; matches that fail their check are dropped."""
    mails = emails(text)
    if not DIGIT(text):
        return [mails, [], [], []]
    ips = [
        m.span() for m in IP(text)
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m.group().split("."))
    ]
    cards = [m.span() for m in CARD(text) if 16 <= len(d := digits_of(m.group())) <= 19 and luhn(d)]
    phones = [m.span() for m in PHONE(text) if 8 <= len(digits_of(m.group())) <= 15]
    return [mails, ips, cards, phones]


def numbers(text: str) -> Iterator[Span]:
    """Groups of digits that belong together, without those that are part of a word."""
    for m in NUMBER(text):
        end = m.end()
        if ALPHANUMERIC(text, end):
            continue
        first = GROUP_START(text, m.start(), end)
        if first:
            start = first.start()
            if text[start - 1 : start] == "(" and not ALPHANUMERIC(text, start - 2, start - 1):
                start -= 1
            yield start, end


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Further spans that could be personal data, possibly overlapping."""
    for start, end in numbers(text):
        if len(digits_of(text[start:end])) >= MIN_NUMBER_DIGITS:
            yield "number", start, end
    for m in DIGIT_RUN(text):
        yield "number", *m.span()
    for m in SECRET(text):
        if DIGIT(m.group()):
            yield "secret", *m.span()


def span_features(kind: str, text: str, start: int, end: int) -> list[float]:
    """Format of the span, and the words and sign just before it."""
    span, before = text[start:end], text[max(0, start - CONTEXT) : start].lower()
    n = len(span)
    digits = digits_of(span)
    letters = sum(c.isalpha() for c in span)
    runs = regex.findall(r"[0-9]+", span)
    sign = before.rstrip(" \"'")[-1:]
    return [
        kind == "secret", n, len(digits), letters, sum(c.isupper() for c in span) / n,
        len(set(span)) / n, len(runs), max(map(len, runs), default=0), len(runs[0]) if runs else 0,
        len(runs[-1]) if runs else 0, span.count("-"), span.count("."), span.count(" "), "(" in span,
        luhn(digits), sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:])) / n,
        sign in ("=", ":"), *[any(word in before for word in words) for words in CONTEXT_WORDS],
    ]


def made_up_example(rng: random.Random) -> tuple[str, str, bool]:
    """(words before, span, whether it is personal): invented, none of it real."""
    def digits(n: int) -> str:
        return "".join(rng.choice("0123456789") for _ in range(n))

    def letters(n: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz0123456789") -> str:
        return "".join(rng.choice(alphabet) for _ in range(n))

    def card(valid: bool) -> str:
        start = digits(15)
        return start + rng.choice([d for d in "0123456789" if luhn(start + d) == valid])

    words = ["", "and then ", "of the ", "it was "]
    secret, phone, identity, neutral = ([f"{w} " for w in group] for group in CONTEXT_WORDS)
    signs = ["", "= ", ": ", '= "', "is "]
    hexes = "0123456789abcdef"
    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    personal = rng.random() < 0.5
    if personal:
        before, span = rng.choice([
            (rng.choice(secret), letters(rng.choice([20, 24, 32, 40, 64]), rng.choice([hexes, mixed]))),
            (rng.choice(identity + words), card(valid=True)),
            (rng.choice(phone), f"({digits(3)}) {digits(3)}-{digits(4)}"),
            (rng.choice(phone), f"{digits(3)}-{digits(3)}-{digits(4)}"),
            (rng.choice(phone), f"0{digits(3)} {digits(6)}"),
            (rng.choice(identity), f"{digits(3)}-{digits(2)}-{digits(4)}"),
            (rng.choice(identity), rng.choice(["DE", "FR", "ES", "GB"]) + digits(20)),
            (rng.choice(identity), digits(rng.choice([9, 10, 12, 15]))),
        ])
    else:
        before, span = rng.choice([
            (rng.choice(neutral + words), f"20{digits(2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}"),
            (rng.choice(neutral + words), f"{rng.randint(10, 28)}.0{rng.randint(1, 9)}.20{digits(2)}"),
            (rng.choice(neutral + words), card(valid=False)),
            (rng.choice(neutral + words), digits(rng.randint(7, 12))),
            (rng.choice(neutral), letters(40, hexes)),
            (rng.choice(words), f"{digits(3)} {digits(3)} {digits(3)}"),
            (rng.choice(words), f"{digits(4)} {digits(4)}"),
            (rng.choice(neutral + words), f"978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}"),
            (rng.choice(words), letters(rng.randint(14, 30), "abcdefghijklmnopqrstuvwxyz") + digits(2)),
        ])
    return rng.choice(words) + before + rng.choice(signs), span, personal


@lru_cache(maxsize=1)
def span_judge() -> tuple[BoostedTrees, float]:
    """The trees, and the score from which unseen examples are precise enough (0.5 at least)."""
    rng = random.Random(5)
    rows, labels = [], []
    while len(rows) < EXAMPLES:
        before, span, personal = made_up_example(rng)
        text = before + span
        for kind, start, end in candidates(text):
            if start >= len(before) - 1 and end == len(text):
                rows.append(span_features(kind, text, start, end))
                labels.append(personal)
    x, y = np.array(rows, float), np.array(labels, float)
    cut = len(x) * 2 // 3
    trees = fit_boosted_trees(x[:cut], y[:cut], n_trees=60)
    score, truth = trees.score(x[cut:]), y[cut:]
    order = np.argsort(-score)
    precision = np.cumsum(truth[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(precision >= WANTED_PRECISION)
    return trees, max(0.5, float(score[order[enough[-1]]])) if len(enough) else 1.0


def further_spans(text: str, taken: list[Span], judge: tuple[BoostedTrees, float]) -> list[tuple[str, int, int]]:
    """Candidates that the trees accept and that overlap nothing taken or likelier."""
    trees, threshold = judge
    found = list(candidates(text)) if DIGIT(text) else []
    if not found:
        return []
    scores = trees.score(np.array([span_features(k, text, a, b) for k, a, b in found], float))
    spans = sorted(taken)
    chosen = []
    for i in np.argsort(-scores, kind="stable"):
        kind, start, end = found[i]
        if scores[i] < threshold:
            break
        at = bisect_left(spans, (end,))
        # Spans of different kinds may overlap one another, so look at a few.
        if any(b > start for _, b in spans[max(0, at - len(KINDS)) : at]):
            continue
        spans.insert(at, (start, end))
        chosen.append((kind, start, end))
    return sorted(chosen, key=lambda s: (KINDS.index(s[0]), s[1]))


def all_spans(text: str, judge: tuple[BoostedTrees, float]) -> tuple[list[list[Span]], list[tuple[str, int, int]]]:
    """Spans of the fixed formats by kind, and the further ones."""
    base = base_spans(text)
    return base, further_spans(text, [span for spans in base for span in spans], judge)


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind, as in ``[EMAIL]``."""
    parts, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            parts += [text[free:start], f"[{kind.upper()}]"]
        free = max(free, end)
    return "".join([*parts, text[free:]])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the number of spans of each fixed format, ``base_spans`` and ``spans``.

    Spans are given as ``kind:start:end`` in code points, end exclusive, joined by
    commas, by kind and then by start; ``spans`` holds the further ones as well.
    Texts without personal data, empty and NULL ones have none.
    """
    judge = span_judge()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in slices(batches):
            counts, base_texts, all_texts = [], [], []
            for text in texts:
                base, further = all_spans(text, judge)
                named = [f"{k}:{a}:{b}" for k, spans in zip(BASE_KINDS, base) for a, b in spans]
                counts.append([len(spans) for spans in base])
                base_texts.append(",".join(named))
                all_texts.append(",".join([*named, *(f"{k}:{a}:{b}" for k, a, b in further)]))
            yield pa.RecordBatch.from_arrays(
                [keys, *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(base_texts), pa.array(all_texts)],
                ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_spans", "spans"],
            )

    counts = ", ".join(f"n_{kind} bigint" for kind in BASE_KINDS)
    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, f"doc_id {id_type(docs, id_col)}, {counts}, base_spans string, spans string"
    )


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input with every span in its texts replaced by its kind.

    All rows and columns stay; texts without personal data, empty and NULL ones are
    unchanged, and repeated rows stay equal.
    """
    judge = span_judge()

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        base, further = all_spans(text, judge)
        named = [(k, a, b) for k, spans in zip(BASE_KINDS, base) for a, b in spans]
        return redacted(text, named + further)

    def redact(texts: pa.Array) -> pa.Array:
        # A few texts at a time, so that only they exist as Python strings.
        parts = [pa.array(map(clean, texts.slice(at, ROWS).to_pylist()), pa.string()) for at in range(0, len(texts), ROWS)]
        release_memory()
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return docs.withColumn(text_col, F.arrow_udf(redact, "string")(F.col(f"`{text_col}`")))
