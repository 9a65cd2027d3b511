"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb
from pyspark.sql import DataFrame

from ledgerkit.sources.inputs import INPUT_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if v == 0 else v
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):  # Decimal
        return _norm(float(v), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def _split(row: tuple) -> tuple[tuple, tuple]:
    exact = tuple(v for v in row if not isinstance(v, float))
    approx = tuple(v for v in row if isinstance(v, float))
    return exact, approx


def _close(a: tuple, b: tuple, rel: float) -> bool:
    return all((x == y) or (isinstance(x, float) and isinstance(y, float)
                            and math.isclose(x, y, rel_tol=rel, abs_tol=rel)) for x, y in zip(a, b))


def compare(df: DataFrame, folder: str, sql: str, rel: float = 1e-6) -> str | None:
    """None when the results are equal as multisets, else a description.

    Non-float values must be equal; floats may differ by ``rel`` (relative or
    absolute), since sums of doubles depend on the order of addition.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if len(s_rows) != len(d_rows):
        return f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    groups: dict[tuple, list] = {}
    for r in s_rows:
        e, a = _split(tuple(_norm(v, 17) for v in r))
        groups.setdefault(e, []).append(a)
    other: dict[tuple, list] = {}
    for r in d_rows:
        e, a = _split(tuple(_norm(v, 17) for v in r))
        other.setdefault(e, []).append(a)
    bad = []
    for key in set(groups) | set(other):
        xs = sorted(groups.get(key, []), key=lambda t: tuple(-1e308 if v != v else v for v in t))
        ys = sorted(other.get(key, []), key=lambda t: tuple(-1e308 if v != v else v for v in t))
        if len(xs) != len(ys) or not all(_close(x, y, rel) for x, y in zip(xs, ys)):
            bad.append((key, xs[:2], ys[:2]))
    if not bad:
        return None
    return f"{len(bad)} row groups differ, e.g. {bad[:3]}"
