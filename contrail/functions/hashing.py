"""Content hashes: deterministic tie-breaks and short keys of whole rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sha256_of_parts(*parts: Column) -> Column:
    """SHA-256 digest (32 bytes) of the parts joined by '|', NULL parts as ''."""
    joined = F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    return F.unhex(F.sha2(joined, 256))


def sha256_of_row(schema: T.StructType) -> Column:
    """SHA-256 digest of a whole row: NULL equals NULL, NaN equals NaN and -0.0 equals 0.0.

    Each value comes with its length, so rows that differ never give the same text. Columns may
    hold texts, numbers, booleans, times and lists of them.
    """
    def framed(value: Column, kind: T.DataType) -> Column:
        if isinstance(kind, T.ArrayType):
            text = F.array_join(F.transform(value, lambda x: framed(x, kind.elementType)), "")
        else:
            text = (value + F.lit(0.0) if isinstance(kind, (T.FloatType, T.DoubleType)) else value).cast("string")
        return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*[framed(F.col(f.name), f.dataType) for f in schema]), 256))
