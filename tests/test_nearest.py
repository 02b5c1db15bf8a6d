"""Nearest sellers against a comparison of every area with every seller."""

import math
import random

from pyspark.sql import functions as F

from marketlens.operators.nearest import _on_sphere, _within_reach, nearest_offers


def km(a, b):
    (lat1, lng1), (lat2, lng2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_offers_are_those_of_all_pairs(spark):
    rng = random.Random(5)
    # A crowded town, a line across the date line, both poles, far-off points and one place shared by many sellers.
    town = [(-23 + rng.gauss(0, 0.05), -46 + rng.gauss(0, 0.05)) for _ in range(60)]
    far = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    points = town + far + [(10.0, 179.99), (10.0, -179.99), (90.0, 0.0), (-90.0, 50.0), (0.0, 0.0)] + [(5.0, 5.0)] * 6
    offers = [(rng.choice("abc"), f"s{rng.randrange(70):02}", *p) for p in points for _ in range(2)]
    offers += [("few", "s1", 1.0, 1.0), ("few", "s1", 2.0, 2.0), ("few", "s2", -60.0, 100.0)]
    spots = rng.sample(points, 40) + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    areas = [(n, category, *p) for n, p in enumerate(spots) for category in ("a", "b", "c", "few", "none")]
    got = {}
    for r in nearest_offers(spark.createDataFrame(areas, "area int, category string, lat double, lng double"),
                            spark.createDataFrame(offers, "category string, seller_id string, lat double, lng double")).collect():
        got.setdefault((r["area"], r["category"]), {})[r["rank"]] = (r["seller_id"], r["distance_km"])
    for area, category, *p in areas:
        nearest = {}
        for c, seller, *q in offers:
            if c == category:
                nearest[seller] = min(nearest.get(seller, math.inf), km(q, p))
        wanted = sorted((round(d, 6), s) for s, d in nearest.items())[:3]
        found = got.get((area, category), {})
        assert sorted(found) == list(range(1, len(wanted) + 1))
        assert [(round(d, 6), s) for s, d in (found[n] for n in sorted(found))] == wanted


def test_few_cubes_around_an_area_reach_the_sellers_wanted(spark):
    rng = random.Random(6)
    points = [(n, "a", rng.uniform(-30, 0), rng.uniform(-60, -40)) for n in range(1500)]
    places = spark.createDataFrame(points, "seller_id int, category string, lat double, lng double")
    sphere = _on_sphere("lat", "lng")
    asked = places.where("seller_id < 300").select(F.col("seller_id").alias("area"), "category", "lat", "lng", *sphere)
    cubes, reach = {}, {}
    for r in _within_reach(asked, places.select("*", *sphere), 3).collect():
        cubes.setdefault(r["area"], set()).add(r["cube"])
        reach[r["area"]] = 6371 * r["reach"]
    third = {n: sorted(km(q, p) for _, _, *q in points)[2] for n, _, *p in points[:300]}
    assert len(cubes) == 300 and max(map(len, cubes.values())) <= 8
    assert all(reach[n] >= 0.999 * third[n] for n in third)
    assert sum(reach[n] ** 2 for n in third) < 12 * sum(d ** 2 for d in third.values())
