"""Backward as-of join without a theta join.

For each left row, the right row with the same key and the greatest match time
at or before the left time. Written literally (join every earlier right row,
keep the newest) the work is quadratic in history. Here both sides are unioned
and a running aggregate over a window picks the newest right row, so no pair
of rows is ever materialised.

Skew: a single key (a hub airport) can hold a large share of the rows, and a
window partition is never split by the engine. The window is therefore
partitioned by (key, time bucket), and optionally by a salt of the left rows. Each bucket inside a key's observed span is
seeded with the best right row of the earlier buckets; the seeds come from a
per-(key, bucket) summary of the right side only. Left rows after a key's last
right bucket need no window: they take the key's overall best right row from a
one-row-per-key table. The left side is read exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.time import epoch_minutes

# Left rows that need no window go to this many hashed partitions.
SPREAD_PARTITIONS = 4096


def asof_join(left: DataFrame, right: DataFrame, *, left_on: Sequence[str], right_on: Sequence[str],
              left_time: str, right_time: str, right_cols: Sequence[str],
              right_available: str | None = None, left_eligible: Column | None = None,
              bucket_minutes: int = 1440, match_time_alias: str | None = None,
              left_salts: int = 1) -> DataFrame:
    """Left-outer backward as-of join.

    left_on / right_on: equality keys (exact match; NULL keys never match).
    left_time / right_time: the right row qualifies when right_time <= left_time.
    right_cols: right columns to attach (NULL when nothing qualifies; a NULL
        value is never filled from an older right row).
    right_available: optional second right time that must also be <= left_time
        (for example a load time); the newest qualifying row by right_time wins.
    left_eligible: optional condition; left rows failing it get no match.
    bucket_minutes: width of the time buckets that partition each key.
    match_time_alias: name for the matched right_time in the output.
    left_salts: split the left rows of every (key, bucket) over this many
        partitions; the bucket's right rows and seed are copied to each of
        them. Worth it when the left side is much larger than the right.
    """
    left_on, right_on = list(left_on), list(right_on)
    keys = [f"_k{i}" for i in range(len(left_on))]
    payload_fields = ([match_time_alias] if match_time_alias else []) + list(right_cols)

    def bucket_of(c: str) -> Column:
        return F.floor(epoch_minutes(c) / bucket_minutes).cast("long")

    # Right side: rows that can match, with the time that gates them (_t), the time
    # that ranks them (_pick) and their readings kept together in one struct (_p).
    r_ok = F.col(right_time).isNotNull()
    for c in right_on:
        r_ok = r_ok & F.col(c).isNotNull()
    gate = F.col(right_time)
    if right_available:
        r_ok = r_ok & F.col(right_available).isNotNull()
        gate = F.greatest(F.col(right_time), F.col(right_available))
    pay = ([F.col(right_time).alias(match_time_alias)] if match_time_alias else [])
    pay += [F.col(c) for c in right_cols]
    r = (right.filter(r_ok)
              .select(*[F.col(c).alias(k) for c, k in zip(right_on, keys)], gate.alias("_t"),
                      F.col(right_time).alias("_pick"), F.struct(*pay).alias("_p"))
              .withColumn("_b", bucket_of("_t")))
    p_type = r.schema["_p"].dataType
    pick_type = r.schema["_pick"].dataType

    # Per (key, bucket): the best right row. Per key: carried best and the next bucket.
    best = F.struct(F.col("_pick").alias("_pick"), F.col("_p").alias("_p"))
    summary = r.groupBy(*keys, "_b").agg(F.max_by(best, F.col("_pick")).alias("_best"))
    by_key = Window.partitionBy(*keys).orderBy("_b")
    carried = summary.select(
        *keys, "_b",
        F.max_by("_best", "_best._pick").over(
            by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_carry"),
        F.lead("_b").over(by_key).alias("_next"))
    # A seed for every later bucket up to the next bucket holding right rows.
    seeds = (carried.filter(F.col("_next").isNotNull())
             .select(*keys, F.explode(F.sequence(F.col("_b") + 1, F.col("_next"))).alias("_b"),
                     F.col("_carry._pick").alias("_pick"), F.col("_carry._p").alias("_p")))
    per_key = summary.groupBy(*keys).agg(F.max("_b").alias("_last_b"),
                                         F.max_by("_best", "_best._pick").alias("_final"))

    # Left side: read once. Rows past their key's last right bucket are resolved
    # from the per-key table; ineligible rows get no match; the rest use the window.
    l_ok = F.col(left_time).isNotNull()
    for c in left_on:
        l_ok = l_ok & F.col(c).isNotNull()
    if left_eligible is not None:
        l_ok = l_ok & F.coalesce(left_eligible, F.lit(False))
    left_struct = F.struct(*[F.col(c) for c in left.columns])
    l = left.select(*[F.when(l_ok, F.col(c)).alias(k) for c, k in zip(left_on, keys)],
                    F.col(left_time).alias("_t"), left_struct.alias("_l"), l_ok.alias("_ok"))
    l = l.withColumn("_b", bucket_of("_t")).join(per_key, keys, "left")
    past_last = F.col("_ok") & F.col("_last_b").isNotNull() & (F.col("_b") > F.col("_last_b"))
    windowed = F.col("_ok") & F.col("_last_b").isNotNull() & ~past_last
    spread = -1 - F.pmod(F.xxhash64("_l"), F.lit(SPREAD_PARTITIONS))
    salts = max(int(left_salts), 1)
    l_rows = l.select(
        *[F.when(windowed, F.col(k)).alias(k) for k in keys],
        F.when(windowed, F.col("_b")).otherwise(spread).alias("_b"),
        F.pmod(F.xxhash64("_l", F.lit(7)), F.lit(salts)).cast("int").alias("_salt"),
        "_t", F.lit(1).alias("_side"), F.lit(None).cast(p_type).alias("_p"),
        F.lit(None).cast(pick_type).alias("_pick"), "_l",
        F.when(past_last, F.col("_final._p")).alias("_direct"), windowed.alias("_win"))
    null_l = F.lit(None).cast(l.schema["_l"].dataType)
    tail = [null_l.alias("_l"), F.lit(None).cast(p_type).alias("_direct"), F.lit(True).alias("_win")]
    # Right rows and seeds go to every salt of their bucket.
    every_salt = (F.explode(F.sequence(F.lit(0), F.lit(salts - 1))) if salts > 1
                  else F.lit(0)).alias("_salt")
    r_rows = r.select(*keys, "_b", every_salt, "_t", F.lit(0).alias("_side"), "_p", "_pick", *tail)
    seed_rows = seeds.select(*keys, "_b", every_salt,
                             F.lit(None).cast(r.schema["_t"].dataType).alias("_t"),
                             F.lit(0).alias("_side"), "_p", "_pick", *tail)

    # Per (key, bucket, salt): seeds first, then rows by time, right before left on
    # equal times (the bound is inclusive); a running max by pick time gives the match.
    main_w = (Window.partitionBy(*keys, "_b", "_salt").orderBy(F.col("_t").asc_nulls_first(), "_side")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (seed_rows.unionByName(r_rows).unionByName(l_rows)
               .withColumn("_m", F.max_by("_p", "_pick").over(main_w))
               .filter(F.col("_side") == 1)
               .select("_l", F.when(F.col("_win"), F.col("_m")).otherwise(F.col("_direct")).alias("_m")))
    cols = [F.col(f"_l.{c}").alias(c) for c in left.columns]
    cols += [F.col(f"_m.{c}").alias(c) for c in payload_fields]
    return matched.select(*cols)
