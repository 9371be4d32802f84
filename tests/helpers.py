"""Comparison helpers: run reference SQL in DuckDB and compare multisets."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections import Counter

import duckdb


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.12g}")
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_multiset(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    ca = Counter(tuple(_norm(v) for v in r) for r in a)
    cb = Counter(tuple(_norm(v) for v in r) for r in b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).items())[:5]
    only_b = list((cb - ca).items())[:5]
    return False, f"rows {sum(ca.values())} vs {sum(cb.values())}; only left {only_a}; only right {only_b}"


def assert_matches_sql(df, folder: str, sql: str) -> None:
    cols, rows = spark_rows(df)
    dcols, drows = duck_rows(folder, sql)
    assert cols == dcols, f"columns {cols} vs {dcols}"
    ok, msg = same_multiset(rows, drows)
    assert ok, msg


def sorted_rows(df) -> list[tuple]:
    """Collected rows, NaN made comparable, in a stable order."""
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
