"""Property checks of column expressions over many generated inputs."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.expressions import days_between, haversine_km, parse_time

lon = st.floats(min_value=-180, max_value=180, allow_nan=False)
lat = st.floats(min_value=-90, max_value=90, allow_nan=False)
points = st.lists(st.tuples(lon, lat, lon, lat), min_size=1, max_size=60)


def _km(lng1, lat1, lng2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2)
    return 2 * 6371 * math.asin(math.sqrt(min(a, 1.0)))


@settings(max_examples=5, deadline=None)
@given(points)
def test_haversine_matches_formula_and_is_symmetric(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = df.select(
        haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("ab"),
        haversine_km(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("ba"),
        haversine_km(F.col("a"), F.col("b"), F.col("a"), F.col("b")).alias("aa")).collect()
    for (a, b, c, d), r in zip(rows, out):
        assert math.isclose(r["ab"], _km(a, b, c, d), rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(r["ab"], r["ba"], rel_tol=1e-9, abs_tol=1e-6)
        assert r["aa"] == 0.0 and 0.0 <= r["ab"] <= math.pi * 6371 + 1e-6


stamps = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 12, 31))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(stamps, stamps), min_size=1, max_size=60))
def test_durations_are_exact_wall_clock_days(spark, pairs):
    rows = [(a.strftime("%Y-%m-%d %H:%M:%S"), b.strftime("%Y-%m-%d %H:%M:%S")) for a, b in pairs]
    df = spark.createDataFrame(rows, "s string, e string")
    out = df.select(days_between(parse_time("s"), parse_time("e")).alias("d")).collect()
    for (a, b), r in zip(pairs, out):
        expected = (b.replace(microsecond=0) - a.replace(microsecond=0)).total_seconds() / 86400
        assert math.isclose(r["d"], expected, rel_tol=1e-12, abs_tol=1e-12)
