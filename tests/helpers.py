"""Comparison helpers shared by the tests."""

import datetime
import decimal
import math


def canon(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return str(v)


def _key(row):
    return tuple((0, "") if x is None else (1, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def table_rows(tbl, cols):
    d = tbl.to_pydict()
    return sorted((tuple(canon(d[c][i]) for c in cols) for i in range(tbl.num_rows)), key=_key)


def close(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got, expected, rel: float = 1e-9):
    """Order-insensitive equality of two Arrow tables with float tolerance."""
    cols = got.column_names
    assert cols == expected.column_names, (cols, expected.column_names)
    a, b = table_rows(got, cols), table_rows(expected, cols)
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if not all(close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, bad[:3]


def duckdb_for(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("shop_events", "model_scores", "model_params", "segment_names", "profile_runs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def run_sql(con, sql):
    out = con.sql(sql).arrow()
    return out.read_all() if hasattr(out, "read_all") else out
