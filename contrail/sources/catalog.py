"""Models as named tables in the session's catalog, one schema for each layer.

A new edition of a table is written to a folder of its own and the name is pointed at it
afterwards, so readers of the name see one whole edition or the other, and files that a name
pointed to before stay where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def create_schema(spark: SparkSession, layer: str, path: str) -> None:
    """Create a layer's schema at ``path`` if the catalog doesn't have it."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{path}'")


def publish_table(table: DataFrame, name: str, path: str, bucket_by: str | None = None) -> DataFrame:
    """Publish a table as ``schema.table``; the table read by that name.

    With ``bucket_by`` it is bucketed and sorted by that column, into as many buckets as the
    session has shuffle partitions, so grouping or joining by it needs no exchange. A table that
    exists must have been published with the same columns and buckets.
    """
    spark = table.sparkSession
    edition = f"{name}_{uuid.uuid4().hex[:12]}"
    writer = table.write
    if bucket_by:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = table.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    folder = f"{path}/{edition}"
    writer.option("path", folder).saveAsTable(edition)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        # The edition's files lie outside the catalog's own folders, so only its name goes.
        spark.sql(f"DROP TABLE {edition}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"ALTER TABLE {edition} RENAME TO {name}")
    return spark.table(name)
