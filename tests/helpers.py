"""Comparison helpers shared by the tests."""

import math

import duckdb


def duck(data_dir, sql, tables=("descriptors", "compositions", "upload_lines")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (2, round(v, 6)) for v in row)


def assert_rows_close(got, want, rel=1e-9, abs_tol=1e-9):
    """Order-insensitive comparison of two row lists with a float tolerance."""
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, w)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (g, w)
            else:
                assert a == b, (g, w)
