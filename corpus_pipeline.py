"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns documents with the
same columns; the last returns the packed pieces. Stages are stored in the shared folder
between steps, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.line_dedup import drop_repeated_lines
from contrail.llm.near_dups import similar_documents
from contrail.llm.packing import pack_table
from contrail.llm.pii import mask_personal_data
from contrail.llm.quality import classify_documents
from contrail.session import apply_session_conf
from contrail.sources.stored import store

#: Jaccard similarity of five-word shingles from which two documents are copies.
COPY_SIMILARITY = 0.8


def with_text(changed: DataFrame, columns: list[str]) -> DataFrame:
    """Documents from (row, text): the row's columns with the new text and its length."""
    text = F.when(F.col("row.text").isNotNull(), F.col("text"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return changed.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    apply_session_conf(spark)
    return classify_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).filter("kept").select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat."""
    return with_text(drop_repeated_lines(docs), docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, that of the smallest id; texts without words all stay.

    Rows are told apart by keys of their own, since ids may repeat or be missing.
    """
    rows = store(docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")),
                 "corpus_pipeline")
    groups = similar_documents(rows.select(F.col("key").alias("doc_id"), "row.text"), COPY_SIMILARITY)
    doc_id = F.col("row.doc_id")
    kept = rows.select("key", F.struct(doc_id.isNull(), doc_id, "key").alias("order")).join(
        groups.select(F.col("doc_id").alias("key"), "component_id"), "key").groupBy("component_id").agg(
        F.min("order").getField("key").alias("key"))
    return rows.join(kept, "key", "left_semi").select("row.*")


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return with_text(mask_personal_data(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their place in a training sequence."""
    return pack_table(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_copies),
    ("personal data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    apply_session_conf(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
