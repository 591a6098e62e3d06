"""Intermediate tables written once to the shared folder and read back.

A stored table cuts lineage like a reliable checkpoint, but keeps only the columns
it was given, compressed, and costs one computation of its input. Losing an executor
afterwards loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from contrail.session import new_work_dir


def store(table: DataFrame, job: str) -> DataFrame:
    """Write the table under the shared checkpoint folder and return it read back."""
    spark = table.sparkSession
    path = f"{new_work_dir(spark, job)}/table"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
