"""Export-line parsing against a plain Python CSV parser, and hand-made lines."""

from __future__ import annotations

import csv
import datetime as dt
import re
import tempfile

import pytest

from tests.compare import spark_rows
from tests.conftest import data_dir
from tripflow.plans import exports
from tripflow.schema import RAW_COLUMNS
from tripflow.sources.csv_lines import parse_export_lines

TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?")
COORDS = ("start_lat", "start_lng", "end_lat", "end_lng")


def _time(text):
    if not text or not TIME.fullmatch(text):
        return None
    head, _, frac = text.partition(".")
    try:
        value = dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return value.replace(microsecond=int((frac + "000000")[:6])) if frac else value


def brute_force(rows):
    """Parse (file_name, line_no, line) tuples the slow, obvious way."""
    by_file = {}
    for file_name, line_no, line in rows:
        by_file.setdefault(file_name, []).append((line_no, line))
    good, bad = [], []
    for file_name, lines in by_file.items():
        lines = {n: (l[:-1] if l.endswith("\r") else l) for n, l in lines}
        header = lines.get(1)
        for n, text in sorted(lines.items()):
            if n == 1 or text.strip() == "" or text == header:
                continue
            if header is None or text.count('"') % 2:
                bad.append((file_name, n))
                continue
            names = next(csv.reader([header]))
            fields = next(csv.reader([text]))
            if len(fields) != len(names):
                bad.append((file_name, n))
                continue
            record = {k: (v if v != "" else None) for k, v in zip(names, fields)}
            start, end = _time(record.get("started_at")), _time(record.get("ended_at"))
            if start is None or end is None:
                bad.append((file_name, n))
                continue
            try:
                coords = {c: float(record[c]) if record.get(c) else None for c in COORDS}
            except ValueError:
                bad.append((file_name, n))
                continue
            record.update(coords, started_at=start.isoformat(), ended_at=end.isoformat())
            good.append(tuple(record.get(c) for c in RAW_COLUMNS))
    return good, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, folder):
    where = data_dir(folder)
    lines = spark.read.parquet(f"{where}/ride_csv_lines.parquet")
    expected_good, expected_bad = brute_force(
        [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    )
    out = tempfile.mkdtemp(prefix="ingest-")
    got = spark_rows(exports.ingest_trip_csv_exports(spark, where, out))
    assert sorted(got, key=str) == sorted(expected_good, key=str)
    rejects = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r.file_name, r.line_no) for r in rejects) == sorted(expected_bad)
    text = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    assert all(r.line == text[(r.file_name, r.line_no)] and r.reason for r in rejects)


HEADER = ",".join(RAW_COLUMNS)
SWAPPED = (
    "ride_id,started_at,ended_at,member_casual,start_station_id,start_station_name,"
    "start_lat,start_lng,end_station_id,end_station_name,end_lat,end_lng,rideable_type"
)


def test_hand_made_lines(spark):
    # Made-up export lines for the test, one quirk per line.
    lines = [
        ("a.csv", 1, HEADER + "\r"),
        ("a.csv", 2, 'r1,classic_bike,2026-09-01 08:00:00,2026-09-01 08:10:00.5,'
                     '"Pier ""A"", North",HB001,Elm,5003.10,40.7,-74.0,40.71,-74.01,member\r'),
        ("a.csv", 3, ""),
        ("a.csv", 4, HEADER),
        ("a.csv", 5, "r2,classic_bike,2026-09-31 08:00:00,2026-09-01 08:10:00,A,JC1,B,JC2,1,2,3,4,member"),
        ("a.csv", 6, "r3,classic_bike,2026-09-01 08:00:00,,A,JC1,B,JC2,1,2,3,4,member"),
        ("a.csv", 7, "r4,classic_bike,2026-09-01 08:00:00,2026-09-01 09:00:00,A,JC1,,,1,2,,,casual"),
        ("a.csv", 8, "r5,classic_bike,2026-09-01 08:00:00,2026-09-01 09:00:00,A,JC1,B,JC2,x,2,3,4,member"),
        ("a.csv", 9, "r6,classic_bike,2026-09-01 08:00:00,2026-09-01 09:00:00,A,JC1,B,JC2,1,2,3,4,member,extra"),
        ("a.csv", 10, 'r7,classic_bike,2026-09-01 08:00:00,2026-09-01 09:00:00,"A,JC1'),
        ("b.csv", 1, SWAPPED),
        ("b.csv", 2, "r8,2026-09-02 10:00:00.123,2026-09-02 10:30:00,casual,JC9,Oak,1.5,2.5,,,,,electric_bike"),
        ("c.csv", 2, "r9,classic_bike,2026-09-01 08:00:00,2026-09-01 09:00:00,A,JC1,B,JC2,1,2,3,4,member"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    parsed = parse_export_lines(df)
    rows = {r.ride_id: r for r in parsed.rows.collect()}
    assert sorted(rows) == ["r1", "r4", "r8"]
    r1 = rows["r1"]
    assert r1.start_station_name == 'Pier "A", North'
    assert r1.end_station_id == "5003.10"
    assert r1.ended_at == dt.datetime(2026, 9, 1, 8, 10, 0, 500000)
    assert r1.member_casual == "member"
    assert rows["r4"].end_station_name is None and rows["r4"].end_lat is None
    r8 = rows["r8"]
    assert (r8.rideable_type, r8.start_station_name, r8.start_lat) == ("electric_bike", "Oak", 1.5)
    assert r8.started_at == dt.datetime(2026, 9, 2, 10, 0, 0, 123000)
    reasons = {(r.file_name, r.line_no): r.reason for r in parsed.rejects.collect()}
    assert reasons == {
        ("a.csv", 5): "bad started_at",
        ("a.csv", 6): "empty ended_at",
        ("a.csv", 8): "bad start_lat",
        ("a.csv", 9): "field count",
        ("a.csv", 10): "unbalanced quotes",
        ("c.csv", 2): "no header",
    }
