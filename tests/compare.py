"""Order-insensitive comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def canonical(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, bool):
            key.append((1, str(v)))
        elif isinstance(v, (int, float)):
            key.append((2, f"{round(float(v), 6):.6f}"))
        else:
            key.append((3, str(v)))
    return key


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(df):
    return [tuple(canonical(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(canonical(v) for v in row) for row in cur.fetchall()]


def assert_same_rows(df, con, sql, ordered: bool = False, rel: float = 1e-9):
    """Same columns, same rows (as a multiset unless ``ordered``)."""
    names, expected = duck_rows(con, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        bad = [
            (names[j], g[j], e[j]) for j in range(len(names)) if not _same(g[j], e[j], rel)
        ]
        assert not bad, f"row {i}: {bad}\n got {g}\n exp {e}"
