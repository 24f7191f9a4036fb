"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("world_cities", "gazetteer", "geocode_responses", "weather_files", "poi_files", "poi_catalog")


# DuckDB type names and the Spark type each must match.
SPARK_TYPE = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
    "VARCHAR[]": "array<string>",
}


def duckdb_relation(root: Path, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con, con.sql(sql)


def duckdb_rows(root: Path, sql: str) -> tuple[list[str], list[tuple]]:
    _, rel = duckdb_relation(root, sql)
    return list(rel.columns), rel.fetchall()


def assert_same_types(spark_df, root: Path, sql: str) -> None:
    _, rel = duckdb_relation(root, sql)
    want = [SPARK_TYPE.get(str(t), str(t)) for t in rel.types]
    got = [f.dataType.simpleString() for f in spark_df.schema.fields]
    assert got == want, list(zip(spark_df.columns, got, want))


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, Decimal):
        return norm(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def assert_same_rows(spark_df, root: Path, sql: str, places: int = 6) -> None:
    cols, expected = duckdb_rows(root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = Counter(tuple(norm(v, places) for v in r) for r in spark_df.collect())
    want = Counter(tuple(norm(v, places) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
