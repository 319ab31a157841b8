"""Compare a Spark result with a DuckDB statement over the same tables, as multisets of rows."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("device_messages", "sensors", "sites", "weather_responses")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone(dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(folder: str, statement: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(statement)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, folder: str, statement: str):
    cols, drows = duck_rows(folder, statement)
    srows = [tuple(r) for r in df.select(*cols).collect()]
    a = Counter(tuple(_norm(x) for x in r) for r in srows)
    b = Counter(tuple(_norm(x) for x in r) for r in drows)
    return a - b, b - a, len(srows), len(drows)
