"""Declarative data tests that return their violations; an empty result passes.

Each check is one aggregation pass over the model. Counts for many columns are
taken together in a single ``agg`` and unpivoted afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.time import ntz_literal

KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """(model, column_name, null_rows) for every listed column, zeros included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(f"_n{i}")
                      for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                      for i, c in enumerate(columns)])
    return counts.select(F.lit(model).alias("model"), F.explode(pairs).alias("_p")) \
                 .select("model", "_p.column_name", "_p.null_rows")


def not_null_failures(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """Tested columns holding NULLs, with their NULL counts."""
    return null_counts(df, model, columns).filter(F.col("null_rows") > 0)


def duplicate_values(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-NULL values of one column occurring more than once."""
    return (df.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .filter(F.col("occurrences") > 1)
              .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                      "value", "occurrences"))


def _as_key_text(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, KEY_TIME_FORMAT)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("NULL"))


def duplicate_combinations(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """Combinations of the columns occurring more than once; NULLs compare equal."""
    groups = (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
                .filter(F.col("occurrences") > 1))
    key = F.concat_ws("|", *[_as_key_text(df, c) for c in columns])
    return groups.select(F.lit(model).alias("model"), key.alias("key_text"), "occurrences")


def count_failures(df: DataFrame, model: str, not_null: Sequence[str], unique: Sequence[str],
                   unique_combinations: Sequence[Sequence[str]]) -> DataFrame:
    """(test_name, failures) of all tests of a model, zeros included, from one scan.

    A not-null test counts NULL rows. A uniqueness test counts the rows in duplicated groups;
    single columns ignore NULLs, in combinations NULLs compare equal. The rows are grouped by
    every tested key at once with grouping sets, and the first set also counts the NULLs.
    """
    tests = [("unique", [c]) for c in unique] + [("unique_combination", list(cs)) for cs in unique_combinations]
    keys = [f"key{i}" for i in range(len(tests))]
    nulls = [f"null{i}" for i in range(len(not_null))]
    rows = df.select(*[F.struct(*columns).alias(key) for key, (_, columns) in zip(keys, tests)],
                     *[F.col(c).isNull().alias(name) for name, c in zip(nulls, not_null)])
    groups = rows.groupingSets([[key] for key in keys], *keys) if keys else rows.groupBy()
    counted = groups.agg(F.count("*").alias("rows"), *[F.count_if(name).alias(f"{name}_rows") for name in nulls],
                         *[(F.grouping(key) == 0).alias(f"by_{key}") for key in keys])

    def total(name: str, rows: str, when: Column) -> Column:
        failures = F.coalesce(F.sum(F.when(when, F.col(rows))), F.lit(0)).cast("long")
        return F.struct(F.lit(name).alias("test_name"), failures.alias("failures"))

    first = F.col(f"by_{keys[0]}") if keys else F.lit(True)
    found = [total(f"not_null:{model}:{c}", f"{name}_rows", first) for name, c in zip(nulls, not_null)]
    for key, (kind, columns) in zip(keys, tests):
        repeated = F.col(f"by_{key}") & (F.col("rows") > 1)
        if kind == "unique":
            repeated &= F.col(key).getField(columns[0]).isNotNull()
        found.append(total(f"{kind}:{model}:{'+'.join(columns)}", "rows", repeated))
    return counted.agg(F.array(*found).alias("tests")).select(F.inline("tests"))


def rows_since(df: DataFrame, time_col: str, now: dt.datetime, window_minutes: int) -> DataFrame:
    """One row: rows with ``time_col`` >= now - window (inclusive) and the latest time."""
    since = F.timestamp_add("MINUTE", F.lit(-int(window_minutes)),
                            ntz_literal(now))
    return df.agg(F.count_if(F.col(time_col) >= since).cast("long").alias("rows_recent"),
                  F.max(time_col).alias("last_loaded_at"))


def missing_columns(spark: SparkSession, tables: dict[str, list[str]],
                    required: dict[str, Sequence[str]], shown: int = 30) -> DataFrame:
    """(table_name, missing_column, available) for every required column a table lacks.

    Works on schemas only; no data is read.
    """
    rows = []
    for name, needed in required.items():
        have = tables.get(name, [])
        for col in needed:
            if col not in have:
                rows.append((name, col, ", ".join(have[:shown])))
    schema = "table_name string, missing_column string, available string"
    return spark.createDataFrame(rows, schema)
