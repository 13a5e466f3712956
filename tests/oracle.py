"""Compare a Spark result with an independent DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "ticket_lines",
    "backlog_lines",
    "loyalty_moves",
    "promotions",
    "stock_days",
    "baselines",
    "competitor_quotes",
    "affinity_scores",
    "campaign_ledger",
    "articles",
    "product_months",
    "shops",
    "members",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(sf_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(sf_path, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((1, 0.0, ""))
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            out.append((0, round(float(x), 6), ""))
        else:
            out.append((0, 0.0, str(x)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(sf_path: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(sf_path)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def mismatches(df, sf_path: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result, compared as multisets."""
    scols, srows = rows_of_spark(df)
    ocols, orows = rows_of_sql(sf_path, sql)
    problems = []
    if [c.lower() for c in scols] != [c.lower() for c in ocols]:
        problems.append(f"columns differ: {scols} vs {ocols}")
        return problems
    if len(srows) != len(orows):
        problems.append(f"row counts differ: spark {len(srows)} vs sql {len(orows)}")
    srows = sorted(srows, key=_key)
    orows = sorted(orows, key=_key)
    for a, b in zip(srows, orows):
        if not _close(a, b):
            problems.append(f"spark {a} != sql {b}")
            if len(problems) >= limit:
                break
    return problems
