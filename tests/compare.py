"""Helpers to compare Spark results with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("statement_rows", "upload_lines", "datasets", "target_requests", "model_calls",
          "run_events")


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row, idx):
    return tuple(str(row[i]) for i in idx)


def compare(spark_df, base: str, sql: str, key: list[str], rel: float = 1e-9,
            abs_: float = 1e-9) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    cols, ref = duckdb_rows(base, sql)
    got = spark_df.select(*cols).collect()
    problems = []
    if len(got) != len(ref):
        problems.append(f"row count {len(got)} != {len(ref)}")
    kidx = [cols.index(k) for k in key]
    ref_map = {}
    for r in ref:
        ref_map.setdefault(_key(r, kidx), []).append(tuple(_norm(v) for v in r))
    for g in got:
        gv = tuple(_norm(v) for v in g)
        k = _key(gv, kidx)
        cands = ref_map.get(k)
        if not cands:
            problems.append(f"unexpected key {k}")
            continue
        match = next((c for c in cands if _close(gv, c, rel, abs_)), None)
        if match is None:
            diffs = [(cols[i], gv[i], cands[0][i]) for i in range(len(cols))
                     if not _close(gv[i], cands[0][i], rel, abs_)]
            problems.append(f"key {k}: {diffs[:4]}")
        else:
            cands.remove(match)
        if len(problems) > 20:
            break
    return problems
