"""Top-1 per group: the row a model keeps for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_columns(order: Sequence, descending: bool = True, nulls_first: bool = True) -> list[Column]:
    """Sort expressions for ``order``; items may be names, Columns or (name, 'asc'|'desc')."""
    out = []
    for item in order:
        direction = "desc" if descending else "asc"
        if isinstance(item, tuple):
            item, direction = item
        c = F.col(item) if isinstance(item, str) else item
        if direction == "desc":
            out.append(c.desc_nulls_first() if nulls_first else c.desc_nulls_last())
        else:
            out.append(c.asc_nulls_first() if nulls_first else c.asc_nulls_last())
    return out


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence,
              descending: bool = True, nulls_first: bool = True) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (descending, NULLs first by default).

    NULL keys form one group, as in SQL window partitions. The plan is a
    ``row_number() = 1`` window, which Spark executes with a partial
    ``WindowGroupLimit`` before the shuffle: every map task forwards at most one
    row per key, so a hot key cannot flood a single reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order_columns(order, descending, nulls_first))
    return (df.withColumn("_rank_in_key", F.row_number().over(w))
              .filter(F.col("_rank_in_key") == 1)
              .drop("_rank_in_key"))
