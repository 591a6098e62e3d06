"""Helpers to run reference SQL in DuckDB and compare it with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["raw_departures", "raw_weather", "airport_directory", "departure_payloads",
          "weather_payloads"]


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, root: str, sql: str, columns: list[str] | None = None):
    cols = columns or spark_df.columns
    got = normalize(spark_rows(spark_df.select(*cols)))
    want_raw = duck_rows(root, f"SELECT {', '.join(cols)} FROM ({sql}) q")
    want = normalize(want_raw)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:3]
        raise AssertionError(f"first differences (spark, duckdb): {diff}")


def assert_same_up_to_ties(spark_df, root: str, sql: str, tie_columns: list[str],
                           candidates_sql: str):
    """Equal on the ranking columns, and every chosen row is one of the candidate rows.

    For models that keep "any" row among rows tied on every ranking column.
    """
    assert_same(spark_df, root, sql, tie_columns)
    cols = spark_df.columns
    got = normalize(spark_rows(spark_df.select(*cols)))
    candidates = set(normalize(duck_rows(root, f"SELECT {', '.join(cols)} FROM ({candidates_sql}) q")))
    missing = [r for r in got if r not in candidates]
    assert not missing, f"rows not among the candidates: {missing[:3]}"
