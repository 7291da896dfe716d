"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

import datetime
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(result) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in result)


def spark_rows(df) -> Counter:
    return rows([tuple(r) for r in df.collect()])


def sql_rows(data_dir: str, sql: str) -> Counter:
    return rows(duck(data_dir).sql(sql).fetchall())


def assert_same(df, data_dir: str, sql: str) -> None:
    got, want = spark_rows(df), sql_rows(data_dir, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
