"""Finding stretches in which a text repeats the same words again and again.

A text is read word by word, and every completed block of 1, 2, 4, 8, ... words is
watched for its return. A word that is appended ends one suffix of each of these
lengths, and each suffix has one block to be compared with: the latest that began
between one and two block lengths earlier. Where they are equal, and equal again one
distance further on, a square has been caught. It is extended to both sides as far as
the words repeat, so that the squares of one stretch merge into one run.

A run of period q that is long enough holds such a block, of the greatest power of two
up to q. So every run is caught at that level, and what is caught later inside a
shorter period's run is a multiple of it. As a text is complete when it comes, a
level's comparisons are done for all of its words in one step: a text of n words costs
log n passes over an array, and each run the words it covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import id_and_text, id_type, slices

MIN_WORDS = 6
MIN_PERIODS = 4
PRIME = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading entries are equal, read in steps of growing length."""
    at, step = 0, 32
    while at < len(left):
        differ = left[at : at + step] != right[at : at + step]
        first = int(differ.argmax()) if len(differ) else 0
        if len(differ) and differ[first]:
            return at + first
        at += len(differ)
        step *= 2
    return len(left)


def _caught(suffixes: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks and the distances at which they return twice.

    ``suffixes`` holds a hash of the ``block`` words from each position on.
    """
    count = len(suffixes)
    ends = np.arange(block, count)
    starts = (ends // block - 1) * block
    again = suffixes[block:] == (suffixes[starts] if block > 1 else suffixes[:-1])
    starts, ends = starts[again], ends[again]
    third = 2 * ends - starts
    inside = third < count
    starts, ends, third = starts[inside], ends[inside], third[inside]
    twice = suffixes[third] == suffixes[starts]
    return starts[twice], (ends - starts)[twice]


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[Run]:
    """(start, length, period) of all runs, by start and then period.

    ``words`` holds one number per word. A run is a stretch whose words equal those
    ``period`` places before, for no smaller period, that can't be extended and has
    at least ``min_words`` words and ``min_periods`` periods (4 or more).
    """
    if min_periods < 4:
        raise ValueError("runs of fewer than four periods may escape")
    n = len(words)
    found: list[Run] = []
    covered = np.zeros(n, np.int64)  # end of the farthest known stretch over each word
    suffixes, block = words, 1
    while min_periods * block <= n:
        done: dict[int, int] = {}
        known = []
        starts, periods = _caught(suffixes, block)
        fresh = covered[starts] < starts + 2 * periods + block
        for start, period in zip(starts[fresh].tolist(), periods[fresh].tolist()):
            if done.get(period, 0) > start + period:
                continue
            after = start + _agreeing(words[start + period :], words[start : n - period]) + period
            before = _agreeing(words[:start][::-1], words[period : start + period][::-1])
            first = start - before
            done[period] = after
            if covered[first] >= after:  # part of a shorter period's run
                continue
            if after - first >= 2 * period:
                known.append((first, after))
            if after - first >= max(min_words, min_periods * period):
                found.append((first, after - first, period))
        for first, after in known:
            np.maximum(covered[first:after], after, out=covered[first:after])
        suffixes = suffixes[:-block] * PRIME + (suffixes[block:] ^ (suffixes[block:] >> np.uint64(29)))
        block *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list, runs: list[Run]) -> list:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row.

    Words are separated by ASCII white space. ``runs`` lists start, length and period
    of each run in words, by start and then period; ``collapsed`` is the text with only
    the first period of each, its words joined by one space. Empty and NULL texts have
    no runs and an empty result. Repeated rows are judged each on their own.
    """
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def judged(text: str) -> tuple[list[dict], str]:
        words = text.encode().split()
        hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words], np.uint64)
        runs = find_runs(hashes)
        named = [{"start": s, "length": length, "period": p} for s, length, p in runs]
        return named, b" ".join(collapsed(words, runs)).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in slices(batches):
            runs, rests = zip(*map(judged, texts))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(runs, pa.list_(item)), pa.array(rests, pa.string())],
                ["doc_id", "runs", "collapsed"],
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run,
        f"doc_id {id_type(docs, id_col)}, "
        "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
    )


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first, then the shorter period.

    Equal ratios of whole numbers are equal as doubles too, and different ones differ,
    as long as length times period stays below 2^52.
    """
    ranked = F.transform(
        runs, lambda r: F.struct((-(r.length / r.period)).alias("rank"), r.start, r.period, r.length)
    )
    return F.array_min(ranked)
