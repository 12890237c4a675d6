"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Used by the test suite: both sides are normalised to plain Python values and
compared as multisets of rows, with a small tolerance on floating point.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

from fleetlens.sources.tables import TABLE_NAMES, table_path


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() or v.as_tuple().exponent >= -4 else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _close(x, y, rel: float = 1e-7) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return x == y


def diff_rows(left: list[tuple], right: list[tuple], digits: int = 6) -> tuple[Counter, Counter]:
    """Rows only on the left and only on the right, floats compared with a relative tolerance."""
    a = Counter(tuple(_norm(v, digits) for v in r) for r in left)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in right)
    extra, missing = a - b, b - a
    if not extra or not missing:
        return extra, missing
    pool = list(missing.elements())
    unmatched = Counter()
    for row in extra.elements():
        hit = next((i for i, other in enumerate(pool)
                    if len(other) == len(row) and all(_close(x, y) for x, y in zip(row, other))), None)
        if hit is None:
            unmatched[row] += 1
        else:
            pool.pop(hit)
    return unmatched, Counter(pool)
