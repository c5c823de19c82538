"""The nearest of many places against comparing all pairs, on made-up stations."""

from __future__ import annotations

import numpy as np

from tripflow.operators.nearest import nearest

COLUMNS = "station_id string, station string, lat double, lng double"


def all_pairs(places: list[tuple], others: list[tuple]) -> dict[tuple, tuple]:
    """(km, id) of the nearest other for each place, by looking at every one."""
    ids = np.array([o[0] for o in others])
    lat, lng = np.radians([o[2] for o in others]), np.radians([o[3] for o in others])
    found = {}
    for place in places:
        p, q = np.radians(place[2]), np.radians(place[3])
        a = np.sin((lat - p) / 2) ** 2 + np.cos(p) * np.cos(lat) * np.sin((lng - q) / 2) ** 2
        km = np.rint(6371.0 * 2 * np.arcsin(np.sqrt(a)) * 100) / 100
        km[ids == place[0]] = np.inf
        best = km.min()
        found[place[:2]] = (float(best), min(ids[km == best]))
    return found


def test_equals_all_pairs_on_twenty_thousand_stations(spark):
    rng = np.random.default_rng(4)
    towns = np.column_stack([rng.uniform(-89, 89, 40), rng.uniform(-180, 180, 40)])
    at = towns[rng.integers(0, 40, 20_000)] + rng.normal(0, 0.05, (20_000, 2))
    at[:300] = [89.99, 10]  # many at one spot beside the pole
    at[300:330, 1] = 179.9999
    at[330:360, 1] = -179.9999
    rows = [(f"s{i % 19_990}", f"n{i}", float(np.clip(a, -90, 90)), float(b)) for i, (a, b) in enumerate(at)]
    places, others = rows[::2] + rows[-3:], rows[1::2] + rows[:40]
    got = nearest(spark.createDataFrame(places, COLUMNS), spark.createDataFrame(others, COLUMNS)).collect()
    assert {(r.place.station_id, r.place.station): (r.distance_km, r.other.station_id) for r in got} == all_pairs(places, others)
    assert len(got) == len(set(places))


def test_missing_coordinates_and_no_others(spark):
    places = spark.createDataFrame([("a", "A", 40.0, -74.0), ("b", None, None, 1.0), ("c", "C", 40.1, -74.0)], COLUMNS)
    others = spark.createDataFrame([("a", "A2", 40.0, -74.0), ("d", "D", None, None)], COLUMNS)
    got = {r.place.station_id: (r.other and r.other.station, r.distance_km) for r in nearest(places, others).collect()}
    assert got == {"a": (None, None), "b": (None, None), "c": ("A2", 11.12)}
    none = nearest(places, others.where("false")).collect()
    assert len(none) == 3 and all(r.other is None and r.distance_km is None for r in none)
