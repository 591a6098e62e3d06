"""How the vocabulary of each source differs from others of the same language.

Every source gives each kept term a smoothed share of its words. Shares depend only on
counts, and most terms have the same few counts, so terms are grouped by count cell first:
the difference is computed once a cell, weighted by how many terms the cell holds. The
leading cells are then expanded into their terms. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.words import split_words
from contrail.session import apply_session_conf
from contrail.sources.stored import store

MIN_DOCUMENTS, TOP_TERMS = 3, 200
#: Counts that a task holds before it sends them on.
HELD_TERMS = 1 << 19
GROUP = ["lang", "source"]


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences, and documents that hold the term.

    Each task adds up its own documents and sends its counts on whenever they fill ``HELD_TERMS``
    entries, so a term may come in several rows.
    """
    def send(seen: dict, holders: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in seen.items():
            size, held = len(terms), holders[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                 pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64()),
                 pa.array([held[term] for term in terms], pa.int64())], [*GROUP, "term", "n", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, holders = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(),
                                          batch["text"].cast(pa.binary())):
                found = split_words(text.as_py() or b"")
                seen[lang, source].update(found)
                holders[lang, source].update(set(found))
            if sum(map(len, seen.values())) >= HELD_TERMS:
                yield from send(seen, holders)
                seen.clear()
                holders.clear()
        yield from send(seen, holders)

    return documents.select(*GROUP, "text").mapInArrow(
        count, "lang string, source string, term string, n long, documents long")


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of the words, in billionths plus one.

    Divides three digits at a time, so that whole numbers stay exact up to 9e15 words.
    """
    whole, rest, found = F.greatest(total + terms, F.lit(1)), count + 1, F.lit(0).cast("long")
    for _ in range(3):
        found = found * 1000 + F.call_function("div", rest * 1000, whole)
        rest = rest * 1000 % whole
    return found + 1


def difference(p: Column, q: Column) -> Column:
    """(p - q)^2 / q, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def source_differences(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): every source against each other one of its language.

    A cell is the pair of counts that a term has in the two sources, and most cells hold a zero.
    So each pair first takes all V terms as cell (0, 0). Every term that a source holds then adds
    what its count changes on its own, and terms that both hold add the rest.
    """
    zero = F.lit(0).cast("long")
    sides = groups.select(*GROUP, F.struct("total", "kept", share(zero, F.col("total"), F.col("kept")).alias("none")).alias("side"))
    one = terms.select("lang", "places", F.inline("places").alias("source", "a"))
    both = one.select(*GROUP, "a", F.inline("places").alias("item", "b")).filter("source < item") \
              .groupBy(*GROUP, "item", "a", "b").agg(F.count("*").alias("terms"))
    counts = one.groupBy(*GROUP, "a").agg(F.count("*").alias("terms"))

    def other(table: DataFrame) -> DataFrame:
        return table.withColumnsRenamed({"source": "item", "side": "item_side"})

    def of(count: str, side: str) -> Column:
        return share(F.col(count), F.col(f"{side}.total"), F.col(f"{side}.kept"))

    p, q, p0, q0 = F.col("p"), F.col("q"), F.col("side.none"), F.col("item_side.none")
    pairs = sides.join(other(sides), "lang").filter("source != item")
    alone = counts.join(sides.select(*GROUP, "side"), GROUP).select(*GROUP, "terms", of("a", "side").alias("p"))
    shared = both.join(sides, GROUP).join(other(sides), ["lang", "item"]).select(
        *GROUP, "item", "terms", "side", "item_side", of("a", "side").alias("p"), of("b", "item_side").alias("q"))

    def rest(p: Column, q: Column, p0: Column, q0: Column) -> Column:
        return F.col("terms") * (difference(p, q) - difference(p, q0) - difference(p0, q) + difference(p0, q0))

    shared = shared.groupBy(*GROUP, "item").agg(F.sum(rest(p, q, p0, q0)).alias("there"), F.sum(rest(q, p, q0, p0)).alias("back"))
    added = (pairs.select(*GROUP, "item", (F.col("side.kept") * difference(p0, q0)).alias("value"))
             .unionByName(pairs.join(alone, GROUP).select(
                 *GROUP, "item", (F.col("terms") * (difference(p, q0) - difference(p0, q0))).alias("value")))
             .unionByName(pairs.join(other(alone).withColumnRenamed("p", "q"), ["lang", "item"]).select(
                 *GROUP, "item", (F.col("terms") * (difference(p0, q) - difference(p0, q0))).alias("value")))
             .unionByName(shared.select("lang", F.inline(F.array(
                 F.struct("source", "item", F.col("there").alias("value")),
                 F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value")))))))
    return added.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


def leading_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """(lang, source, item, value, rank) of the terms that stand out most in each source.

    A cell is a term's count in the source and in the whole language. Cells of equal value
    are merged and ranked by the number of terms before them; only those that start within
    the first ``top`` ranks are expanded, in the order of their UTF-8 bytes.
    """
    found = terms.select("lang", F.inline("places").alias("source", "n"), "term", F.col("n").alias("all"))
    found = found.select(*GROUP, "term", "n", "all")
    p = share(F.col("n"), F.col("total"), F.col("kept"))
    q = share(F.col("all"), F.col("lang_total"), F.col("kept"))
    cells = found.groupBy(*GROUP, "n", "all").agg(F.count("term").alias("terms")).join(groups, GROUP) \
                 .filter(p > q).select(*GROUP, "n", "all", "terms", difference(p, q).alias("value"))
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    leading = cells.groupBy(*GROUP, "value").agg(F.sum("terms").alias("terms")) \
                   .withColumn("place", F.row_number().over(by_value)).filter(F.col("place") <= top) \
                   .withColumn("before", F.sum("terms").over(by_value) - F.col("terms")).filter(F.col("before") < top)
    chosen = store(cells.drop("terms").join(leading.select(*GROUP, "value", "before"), [*GROUP, "value"]), "divergence")
    place = F.row_number().over(Window.partitionBy(*GROUP, "value").orderBy("term"))
    return found.join(chosen, [*GROUP, "n", "all"]).withColumn("place", place).filter(F.col("place") <= top) \
                .withColumn("rank", (F.col("before") + F.col("place")).cast("int")).filter(F.col("rank") <= top) \
                .select(*GROUP, F.col("term").alias("item"), "value", "rank")


def compare_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how sources differ, and by which terms.

    Part ``pair`` ranks the other sources of a language by their total difference, part
    ``term`` the ``top`` terms that a source uses more than its language does. Terms in fewer
    than ``min_documents`` documents of a language are left out. Null text, language and
    source are read as empty; rows that repeat each count; an empty table gives no rows. A
    source without terms still counts as one and is compared by smoothed zero counts.
    """
    read = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in (*GROUP, "text")])
    # One shuffle by term serves both sums: each source's rows of a term meet in one task.
    counted = term_counts(read).repartition("lang", "term").groupBy(*GROUP, "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    terms = store(counted.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"),
        F.collect_list(F.struct("source", "n")).alias("places"))
        .filter(F.col("documents") >= min_documents).drop("documents"), "divergence")
    langs = terms.groupBy("lang").agg(F.count("term").alias("kept"), F.sum("n").alias("lang_total"))
    totals = terms.select("lang", F.inline("places").alias("source", "n")).groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = store(read.select(*GROUP).distinct().join(totals, GROUP, "left").join(langs, "lang", "left")
                   .na.fill(0, ["total", "kept", "lang_total"]), "divergence")
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    pairs = source_differences(terms, groups).withColumn("rank", F.row_number().over(order))
    return pairs.withColumn("part", F.lit("pair")).unionByName(
        leading_terms(terms, groups, top).withColumn("part", F.lit("term"))).select(
        *GROUP, "part", "item", "value", "rank")


def audit_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sources of each language ranked by difference, and the terms that set each apart."""
    apply_session_conf(spark)
    return compare_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
