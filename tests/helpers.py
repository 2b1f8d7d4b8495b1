import math

import duckdb


def duck(root: str, sql: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "replace") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_match(a, b, rel=1e-9):
    """Compare two row lists (order-free) with a float tolerance."""
    sa = sorted((tuple(_norm(x) for x in r) for r in a), key=repr)
    sb = sorted((tuple(_norm(x) for x in r) for r in b), key=repr)
    assert len(sa) == len(sb), (len(sa), len(sb))
    for x, y in zip(sa, sb):
        assert close(x, y, rel), (x, y)


def close(x, y, rel=1e-9):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y)) + 1e-6
    return x == y
