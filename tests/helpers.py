"""Comparison helpers shared by the tests."""

import math
from datetime import datetime, timezone

import duckdb


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        v = v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v.is_integer() and abs(v) < 1e15:
            return str(int(v))
        return repr(round(v, 9))
    return str(v) if v is not None else None


def rows_of(df):
    """Rows of a Spark DataFrame as sorted tuples of normalized values."""
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(tables_dir, tables, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in rel), key=repr)
