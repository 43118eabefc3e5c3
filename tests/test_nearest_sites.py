"""The nearest other site, against every pair of rows."""

from __future__ import annotations

import math
import random

import pytest

from tableaudit.operators import positions


def distance(a: tuple[float, float], b: tuple[float, float]) -> float:
    (x, y), (u, v) = [tuple(map(math.radians, p)) for p in (a, b)]
    part = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(part, 1)))


def crowd() -> list[tuple[str | None, str, str]]:
    """A dense town, sites far away, one site in several places, rows without an id, and repeats."""
    r = random.Random(5)
    town = [(f"t{n}", f"{71 + r.random() / 100:.5f}", f"{51 + r.random() / 100:.5f}") for n in range(60)]
    wide = [(f"w{n}", f"{r.uniform(-180, 180):.3f}", f"{r.uniform(-90, 90):.3f}") for n in range(40)]
    moved = [("m", f"{20 + n / 1000}", "10") for n in range(8)]
    return [*town, *wide, *moved, *town[:5], (None, "20.5", "10"), (None, "20.5", "10"), (None, "-60", "0"), ("t1", "-60.0", "0")]


@pytest.mark.parametrize("rows", [
    crowd(),
    [("a", "180", "0"), ("b", "-179.9", "0"), ("c", "-180", "0.5"), ("c", "0", "90"), ("d", "77", "90.0")],
    [("a", "0", "0"), ("a", "1", "1"), ("b", "180", "0")],
    [("a", "0", "0"), ("a", "0", "0"), ("a", "5", "0")],
    [("a", "0", "0"), ("a", "-0", "0.0"), (None, "0", "0"), ("b", "113,2", "1"), ("b", "E1", "1"), ("b", " 1", "1"), ("b", "181", "0"), ("b", None, "")],
    [(None, "3", "4")],
])
def test_nearest_other_site(spark, rows):
    found = positions.nearest_other_site(spark.createDataFrame(rows, "id string, x string, y string"), "id", "x", "y").collect()
    usable = []
    for n, (site, *place) in enumerate(rows):
        try:
            x, y = (float(p) for p in place if p == p.strip() and "," not in p)
        except (AttributeError, TypeError, ValueError):
            continue
        if abs(x) <= 180 and abs(y) <= 90:
            usable.append((n if site is None else site, rows[n], (x, y)))
    expected = []
    for site, row, place in usable:
        others = [(distance(place, p), r[0]) for s, r, p in usable if s != site]
        if others:
            least = min(others, key=lambda o: o[0])[0]
            expected.append((row, least, {i for d, i in others if d <= least + 1e-6}))
    assert len(found) == len(expected)
    left = list(expected)
    for r in found:
        match = next(e for e in left if e[0] == (r.id, r.x, r.y) and abs(e[1] - r.distance) < 1e-4 and r.nearest_id in e[2])
        left.remove(match)
    assert not left


def test_searching_sites_carry_only_their_place(spark, monkeypatch):
    """Rows that are sent again for every size of cells hold degrees and an id."""
    kept, materialize = {}, positions.materialize

    def keep(df, name):
        kept.setdefault(name, []).append(materialize(df, name))
        return kept[name][-1]

    monkeypatch.setattr(positions, "materialize", keep)
    positions.nearest_other_site(spark.createDataFrame(crowd(), "id string, x string, y string"), "id", "x", "y").collect()
    assert all(len(t.columns) == 3 for t in kept["searching"]) and len(kept["places"][0].columns) == 5
