"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("exam_records", "exam_lines", "landed_files", "state_regions", "income_codes")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, key=None):
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    sort_key = key or (lambda r: tuple(_sortable(x) for x in r))
    a = sorted(actual, key=sort_key)
    e = sorted(expected, key=sort_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9), (ra, re_)
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                assert math.isclose(float(x), y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)


def _sortable(x):
    if x is None:
        return (0, 0, "")
    if isinstance(x, bool):
        return (1, int(x), "")
    if isinstance(x, (int, float)):
        return (1, round(float(x), 6), "")
    return (2, 0, str(x))


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def compare(spark_df, con, sql: str, rel: float = 1e-9, key_cols: int | None = None):
    """Assert the Spark DataFrame holds the same rows as the DuckDB statement."""
    actual = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    expected = [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]
    key = None
    if key_cols:
        key = lambda r: tuple(_sortable(x) for x in r[:key_cols])
    assert_same_rows(actual, expected, rel=rel, key=key)


def shuffled_rows(df) -> list[str]:
    """The schema, as JSON, of the rows of each shuffle in the plan of ``df``; the last shuffle comes first."""
    found, nodes = [], [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop(0)
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            found.append(node.schema().json())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found
