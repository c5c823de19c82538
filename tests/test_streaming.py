"""Streaming jobs: final results equal the batch results, also after a stop."""

from __future__ import annotations

import random
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck
from tripflow.streaming import outages


@pytest.mark.parametrize(
    "job, sql",
    [
        (outages.stream_station_outages, outages.STREAM_STATION_OUTAGES_SQL),
    ],
)
def test_stream_matches_reference_sql(spark, job, sql):
    where = data_dir("sf0.01")
    assert_same_rows(job(spark, where), duck(where), sql)


def _chunks(source: Path, parts: int, seed: int, last_first=None):
    """The rows of ``source`` shuffled into ``parts`` tables."""
    table = pq.read_table(source)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    if last_first is not None:
        order.sort(key=last_first(table))
    size = -(-len(order) // parts)
    return [table.take(order[i * size:(i + 1) * size]) for i in range(parts)]


def _write(chunks, folder: Path, start: int = 0) -> None:
    for i, chunk in enumerate(chunks, start):
        pq.write_table(chunk, folder / f"part-{i:03d}.parquet")


def _split_table(source: Path, folder: Path, parts: int, seed: int, last_first=None) -> None:
    _write(_chunks(source, parts, seed, last_first), folder)
