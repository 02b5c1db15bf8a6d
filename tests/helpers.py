"""Comparison of a Spark result with expected-result SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from marketlens.sources.schemas import TABLE_NAMES


def data_dir(scale: str) -> str:
    """Folder of one data set under TEST_DATA_DIR (sf0.001, sf0.01, odd, ...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in (*TABLE_NAMES, "order_payments"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, float(f"{v:.{digits}g}"))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, dt.datetime):
        return (2, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (2, v.isoformat())
    return (3, str(v))


def normalized(rows, digits: int = 9) -> list[tuple]:
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(x, y, rel: float) -> bool:
    if x[0] != y[0]:
        return False
    if isinstance(x[1], float) and isinstance(y[1], float):
        return math.isclose(x[1], y[1], rel_tol=rel, abs_tol=rel)
    return x[1] == y[1]


def assert_same(df, sql: str, folder: str, rel: float = 1e-9) -> int:
    """Spark rows equal the SQL rows as multisets (floats within ``rel``)."""
    cols, expected = duck(sql, folder)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    a = sorted(got, key=lambda r: normalized([r], 6)[0])
    b = sorted(expected, key=lambda r: normalized([r], 6)[0])
    bad = []
    for x, y in zip(a, b):
        nx, ny = normalized([x], 17)[0], normalized([y], 17)[0]
        if not all(_close(u, v, rel) for u, v in zip(nx, ny)):
            bad.append((x, y))
    if bad:
        raise AssertionError(f"{len(bad)} rows differ, first: {bad[:3]}")
    return len(a)
