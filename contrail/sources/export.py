"""Exports and previews of landed datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Standard CSV quoting; blanks inside text are data, so nothing is trimmed.
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "nullValue": "",
               "emptyValue": '""', "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _csv_ready(df: DataFrame) -> DataFrame:
    """Nested values as JSON and binary as hex, so every column has a text form."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
            c = F.to_json(c)
        elif isinstance(field.dataType, T.BinaryType):
            c = F.hex(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header row (one per file) and no index column.

    The target folder must not exist yet; nothing is ever overwritten.
    """
    _csv_ready(df).write.options(**CSV_OPTIONS).csv(path)


# An unquoted empty field is NULL and a quoted empty field ("") is empty text. The
# reader maps the unquoted form to this marker, which cannot occur in the data.
_NULL_MARKER = "\u0000"


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read exported CSV back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema)
            .options(header="true", escape='"', quote='"', multiLine="true",
                     nullValue=_NULL_MARKER, emptyValue="",
                     ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
            .csv(path))


def table_preview(df: DataFrame, order_by: list[str], rows: int = 5) -> DataFrame:
    """Column names and types with the first ``rows`` rows (by ``order_by``) as text.

    One output row per (row_no, column): the limit is the point of a preview,
    taken with a per-partition top-k and a final merge of at most ``rows``
    rows per partition.
    """
    text = _csv_ready(df)
    first = text.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(rows)
    # The numbering window runs over the at most ``rows`` rows of the preview.
    numbered = first.withColumn("row_no", F.row_number().over(
        Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])).cast("int"))
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cells = F.array(*[F.struct(F.lit(i).alias("column_no"), F.lit(c).alias("column_name"),
                               F.lit(types[c]).alias("data_type"),
                               F.col(c).cast("string").alias("value"))
                      for i, c in enumerate(df.columns, start=1)])
    return numbered.select("row_no", F.explode(cells).alias("_c")).select(
        "row_no", "_c.column_no", "_c.column_name", "_c.data_type", "_c.value")
