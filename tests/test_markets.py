"""Distances on the globe, counties alike and tract segments against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tractwise.catalog.measures import score_input_measures
from tractwise.plans import markets, profile, reach
from tractwise.sources.tables import read_table


def great_circle(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Distance by the angle between unit vectors, another way than the library's."""
    (la, oa), (lb, ob) = (tuple(map(math.radians, p)) for p in (a, b))
    va, vb = (np.array([math.cos(x) * math.cos(y), math.cos(x) * math.sin(y), math.sin(x)]) for x, y in ((la, oa), (lb, ob)))
    return 6371.0088 * 2 * math.asin(min(1.0, float(np.linalg.norm(va - vb)) / 2))


def test_people_in_reach_equal_brute_force(spark):
    rng = random.Random(8)
    # Made-up centers in tight groups: at the 180th meridian, near both poles, on the equator and elsewhere.
    middles = [(51.9, 179.99), (-16.8, -180.0), (89.97, 10.0), (-89.9, -120.0), (90.0, 0.0), (0.0, 0.0), (40.7, -74.0), (64.8, -147.7)]
    points = []
    for lat, lon in middles:
        for _ in range(60):
            near = max(-90.0, min(90.0, lat + rng.uniform(-0.3, 0.3)))
            turn = lon + rng.uniform(-0.3, 0.3) / max(math.cos(math.radians(lat)), 0.002)
            points.append((near, (turn + 180) % 360 - 180))
    points += [points[0]] * 5
    places = [(i, *p) for i, p in enumerate(points[::3])] + [(999, 10.0, 10.0)]
    people = [(lat, lon, i + 1) for i, (lat, lon) in enumerate(points)]
    for shift in (0.0, 123.4):
        def turned(lon: float) -> float:
            return (lon + shift + 180) % 360 - 180

        places_df = spark.createDataFrame([(i, a, turned(o)) for i, a, o in places], "id int, latitude double, longitude double")
        people_df = spark.createDataFrame([(a, turned(o), n) for a, o, n in people], "latitude double, longitude double, population long")
        found = {r["id"]: (r["n_within"], r["population_within"]) for r in reach.within_reach(places_df, people_df, 16.09344).collect()}
        expected = {}
        for i, lat, lon in places:
            inside = [n for a, o, n in people if great_circle((lat, lon), (a, o)) <= 16.09344]
            expected[i] = (len(inside), sum(inside))
        assert found == expected
    assert expected[999] == (0, 0) and len(set(expected.values())) > 50


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_tract_reach_has_every_tract_with_a_center(spark, which, request):
    base = request.getfixturevalue(which)
    rows = read_table(spark, base, "pop_centers").where("latitude is not null and longitude is not null").collect()
    groups = [((r["latitude"], r["longitude"]), r["population"]) for r in rows if "_BG" in r["src_file_name"]]
    expected = []
    for r in rows:
        if "_TR" in r["src_file_name"]:
            parts = [r["statefp"], r["countyfp"], r["tractce"]]
            inside = [n for p, n in groups if great_circle((r["latitude"], r["longitude"]), p) <= 16.09344]
            expected.append((None if None in parts else "".join(parts), r["population"], r["latitude"], r["longitude"], len(inside), sum(inside)))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in reach.population_within_ten_miles(spark, base).collect())


def plain_vectors(spark, base: str, level: str) -> dict[str, np.ndarray | None]:
    names = [m.name for m in score_input_measures()]
    spine = {r[0] for r in read_table(spark, base, "geographies").where(f"sumlevel = '{level}'").select("geo_id").collect()}
    rows = {r["geo_id"]: [r[n] for n in names] for r in profile.score_inputs(spark, base).collect() if r["geo_id"] in spine}
    values = np.array(list(rows.values()), dtype=np.float64)
    mean, spread = np.nanmean(values, axis=0), np.nanstd(values, axis=0)
    z = np.nan_to_num((values - mean) / np.where(spread > 1e-14, spread, np.inf))
    return {g: None if np.isnan(v).all() else row for g, v, row in zip(rows, values, z, strict=True)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_similar_counties_equal_brute_force(spark, which, request, monkeypatch):
    monkeypatch.setattr(markets, "BLOCK", 20)  # several blocks on small tables
    base = request.getfixturevalue(which)
    known = {g: z for g, z in plain_vectors(spark, base, "050").items() if z is not None}
    found: dict[str, list] = {}
    for r in markets.similar_counties(spark, base).orderBy("geo_id", "rank").collect():
        found.setdefault(r["geo_id"], []).append(r)
    assert found.keys() == known.keys()
    for geo, rows in found.items():
        far = {g: float(np.linalg.norm(known[geo] - z)) for g, z in known.items() if g != geo}
        assert [r["rank"] for r in rows] == list(range(1, min(5, len(far)) + 1))
        assert np.allclose([r["distance"] for r in rows], sorted(far.values())[:5], atol=1e-9)
        assert all(abs(far[r["similar_geo_id"]] - r["distance"]) < 1e-9 for r in rows)


def test_equal_distances_go_by_id(spark):
    rows = [(f"g{k}", [float(k // 4), 0.0]) for k in range(12)]
    found = markets.nearest_rows(spark.createDataFrame(rows, "geo_id string, z array<double>"), 4).orderBy("rank").collect()
    assert [r["similar_geo_id"] for r in found if r["geo_id"] == "g5"] == ["g4", "g6", "g7", "g0"]


def test_tract_segments_are_settled(spark, sf001):
    known = plain_vectors(spark, sf001, "140")
    found = {r["geo_id"]: (r["segment"], r["distance"]) for r in markets.market_segments(spark, sf001).collect()}
    assert found == {r["geo_id"]: (r["segment"], r["distance"]) for r in markets.market_segments(spark, sf001).collect()}
    assert found.keys() == known.keys() and {g for g, z in known.items() if z is None} == {g for g, f in found.items() if f == (None, None)}
    ids = [g for g, z in known.items() if z is not None]
    z, own = np.stack([known[g] for g in ids]), np.array([found[g][0] for g in ids])
    assert set(own) == set(range(8))
    centers = np.stack([z[own == s].mean(axis=0) for s in range(8)])
    far = np.linalg.norm(z[:, None] - centers, axis=2)
    assert np.allclose(far[np.arange(len(ids)), own], [found[g][1] for g in ids], atol=1e-6)
    assert (far[np.arange(len(ids)), own] <= far.min(axis=1) + 1e-9).mean() >= 0.99


def test_segments_of_few_and_repeated_rows(spark):
    # Nine different vectors, one of them many times over, and one row without any.
    rows = [(f"a{k}", [float(k), float(k * k % 7)]) for k in range(9)] + [(f"b{k}", [3.0, 2.0]) for k in range(300)] + [("none", None)]
    vectors = spark.createDataFrame(rows, "geo_id string, z array<double>").repartition(5)
    found = {r["geo_id"]: r["segment"] for r in markets.segments(vectors).collect()}
    assert found["none"] is None and {s for s in found.values() if s is not None} == set(range(8))
    assert len({found["a3"], *(found[f"b{k}"] for k in range(300))}) == 1
    few = markets.segments(vectors.where("geo_id in ('a1', 'a2', 'b1')")).collect()
    assert len({r["segment"] for r in few}) == 3 and all(r["distance"] < 1e-9 for r in few)
    assert {tuple(r) for r in markets.segments(vectors.where("z is null")).collect()} == {("none", None, None)}
