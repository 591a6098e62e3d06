"""Flatten nested structs into top-level columns named ``a__b__c``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def leaf_columns(schema: T.StructType, prefix: str = "", sep: str = "__",
                 path: str = "") -> list[Column]:
    """One aliased column per leaf of ``schema``; arrays stay arrays.

    ``prefix`` is the column holding the struct (``rec`` reads ``rec.a.b``).
    """
    out = []
    for field in schema.fields:
        ref = f"{prefix}.`{field.name}`" if prefix else f"`{field.name}`"
        name = f"{path}{sep}{field.name}" if path else field.name
        if isinstance(field.dataType, T.StructType):
            out.extend(leaf_columns(field.dataType, ref, sep, name))
        else:
            out.append(F.col(ref).alias(name))
    return out
