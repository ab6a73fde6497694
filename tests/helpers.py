"""Shared test helpers: small detection frames and row comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession

from sightline import schemas

TABLES = ["detections", "locations", "detection_messages"]


DETECTIONS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.DETECTIONS.fields)
LOCATIONS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.LOCATIONS.fields)


def detections(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Detections from (location, camera, detection, item, timestamp) tuples; all nullable."""
    return spark.createDataFrame(rows, DETECTIONS_DDL)


def locations(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Locations from (id, name) tuples; all nullable."""
    return spark.createDataFrame(rows, LOCATIONS_DDL)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(df: DataFrame, tables_dir: str, sql: str) -> None:
    cols, want = duckdb_rows(tables_dir, sql)
    assert list(df.columns) == list(cols)
    got = multiset(df.collect())
    exp = multiset(want)
    assert got == exp, (
        f"only in Spark: {list((got - exp).elements())[:5]}; "
        f"only in DuckDB: {list((exp - got).elements())[:5]}"
    )
