"""Compare a DataFrame with the result of a SQL statement run by DuckDB.

The source tables of a folder are registered in DuckDB as views under their table
names; both results are normalised to plain Python values and compared as multisets
(or in order, for ordered results).
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(df, sql: str, folder: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(sql, folder)
    assert df.columns == cols, f"columns differ: {df.columns} != {cols}"
    got = normalise(df.collect())
    exp = normalise(expected)
    if ordered:
        assert got == exp, _diff(got, exp)
    else:
        assert Counter(got) == Counter(exp), _diff(got, exp)


def _diff(got, exp) -> str:
    g, e = Counter(got), Counter(exp)
    only_got = list((g - e).items())[:5]
    only_exp = list((e - g).items())[:5]
    return f"{len(got)} vs {len(exp)} rows; only in result: {only_got}; only in SQL: {only_exp}"
