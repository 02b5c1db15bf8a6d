"""Standard city names against a comparison of all pairs in plain Python."""

import os
from collections import Counter, defaultdict
from itertools import combinations

import duckdb

from marketlens.operators import cities
from marketlens.plans import jobs
from tests.helpers import data_dir


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(rows):
    """{(state, city): (standard name, rows)} of (state, zip, city) rows."""
    plain = {city: cities.plain_name(city) for _, _, city in rows}
    group = {(state, plain[city]): {plain[city]} for state, _, city in rows}
    together = defaultdict(set)
    for state, place, city in rows:
        if None not in (state, place, city):
            together[state, place].add(plain[city])
    for (state, _), names in together.items():
        for a, b in combinations(names, 2):
            if one_edit(a, b) and group[state, a] is not group[state, b]:
                merged = group[state, a] | group[state, b]
                for name in merged:
                    group[state, name] = merged
    uses = Counter((state, plain[city]) for state, _, city in rows)
    return {(state, city): (min(group[state, plain[city]], key=lambda n: (-uses[state, n], n or "")), n)
            for (state, city), n in Counter((state, city) for state, _, city in rows).items()}


def found(df):
    rows = df.collect()
    got = {(r["state"], r["city"]): (r["standard_city"], r["uses"]) for r in rows}
    assert len(got) == len(rows)
    return got


def test_plain_names():
    assert cities.plain_name("  SÃO 　 Paulo\r\n") == "sao paulo"
    assert cities.plain_name("São") == "sao"
    assert cities.plain_name(" ") == "" and cities.plain_name(None) is None


def test_misspelt_names_join_their_city(spark):
    # Made-up spellings: a chain of typing mistakes, swapped letters (two edits), other zips and states, odd values.
    names = ["Lisboa", "LISBOA ", "lisboa", "lisbo", "lisb", "lixb", "lixbx", "ilsboa", "Lisbõa", "a", "", " ", "b", "😀b", "bb", "bbb"]
    rows = [("X", 1, n) for n in names] + [("Y", 1, "lisbo"), ("X", 2, "porto"), ("X", 3, "porta"), ("X", 4, "porto"),
                                           ("Y", 5, "porto"), ("Y", 5, "porta"), (None, 1, "lisboa"), (None, 1, "lisbo"),
                                           ("X", None, "lisboas"), ("X", 1, None), (None, None, None)]
    rows += [("Z", 1, "abcdefghijklmnopqrstuvwxyz"[:n]) for n in range(3, 27)] + [("Z", 1, "abc")] * 3
    table = spark.createDataFrame(rows, "p_state string, p_zip_code_prefix int, p_city string")
    got = found(cities.standard_city_names([(table, "p")]))
    assert got == expected(rows)
    assert got["X", "LISBOA "] == ("lisboa", 1) and got["X", "lixbx"][0] == "lisboa"
    assert got["X", "porta"][0] == "porta" and got["Y", "porto"][0] == "porta"
    assert got["Z", "abcdefghijklmnopqrstuvwxyz"][0] == "abc"
    assert cities.standard_city_names([(table.limit(0), "p")]).count() == 0


def test_every_row_of_the_tables_counts(spark):
    for scale in ("sf0.001", "odd"):
        rows = []
        for table, prefix in (("customers", "customer"), ("sellers", "seller"), ("geolocation", "geolocation")):
            path = os.path.join(data_dir(scale), f"{table}.parquet")
            rows += duckdb.sql(f"SELECT {prefix}_state, {prefix}_zip_code_prefix, {prefix}_city FROM '{path}'").fetchall()
        assert found(jobs.city_name_cleanup(spark, data_dir(scale))) == expected(rows)
