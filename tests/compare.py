"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "visit_forms", "dictionary_rows", "mapping_rows", "target_fields", "rule_documents", "name_lists",
)


def canon(v):
    """A hashable, type-neutral form of a value (NaN kept apart from null)."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return canon(v.asDict(recursive=False))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, folder: str, sql: str):
    """The Spark DataFrame equals the SQL result as a multiset of rows, by column name."""
    cols, rows = duck(folder, sql)
    spark_cols = df.columns
    assert [c.lower() for c in spark_cols] == [c.lower() for c in cols], (spark_cols, cols)
    got = Counter(tuple(canon(r[i]) for i in range(len(spark_cols))) for r in df.collect())
    want = Counter(tuple(canon(x) for x in r) for r in rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
