"""URL filter: rules first, then a classifier that reads the words in host names.

Names such as ``freecasinobonus`` hide their words. Each name is split where the words are
most probable (Viterbi over single-word probabilities counted in the pages themselves), and
multinomial naive Bayes scores the words of host and path. Hosts whose names hold a word of
a short seed list teach it what unwanted sites look like; all others stand for wanted ones.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.words import ascii_lower, split_words, words_of
from contrail.session import apply_session_conf
from contrail.sources.stored import store

#: (verdict, host and path): a rule holds for its host and all subdomains.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
#: Words that mark a site of advertising, gambling, adult content, sham medicine or spam.
UNWANTED = ("adult", "ads", "adserver", "advert", "bet", "bets", "betting", "casino", "escort", "gambling",
            "jackpot", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx")
#: The domain name system allows no longer label, so longer names stay whole.
LONGEST_NAME, LONGEST_WORD = 63, 24
#: Word weights are kept by hash, so the model has the same size for any vocabulary.
BUCKETS, SMOOTHING = 1 << 18, 0.1
TAG = re.compile(rb"<[^<>]*>")


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a URL; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(size, rule, verdict) of the longest rule that fits, or null."""
    def fits(rule: str) -> Column:
        site, _, folder = rule.partition("/")
        return ((host == site) | host.endswith("." + site)) & path.startswith("/" + folder)

    found = [F.when(fits(rule), F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"),
                                         F.lit(verdict).alias("verdict"))) for verdict, rule in rules]
    return F.array_max(F.array(*found))


def word_costs(pages: DataFrame, seeds: Sequence[str]) -> DataFrame:
    """(word, cost): minus the logarithm of each word's share of all words in the pages.

    Each seed word counts once more, so that it has a probability even if no page holds it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for html in batch.column(0).cast(pa.binary()):
                found.update(split_words(TAG.sub(b" ", html.as_py() or b"")))
            words = [word for word in found if len(word) <= 4 * LONGEST_WORD]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()).cast(pa.string()), pa.array([found[w] for w in words], pa.int64())],
                ["word", "n"])

    seen = pages.select("html").mapInArrow(count, "word string, n long")
    listed = pages.sparkSession.createDataFrame([(word, 1) for word in seeds], "word string, n long")
    counts = store(seen.unionByName(listed).groupBy("word").agg(F.sum("n").alias("n")), "url_words")
    total = counts.agg(F.sum("n")).first()[0] or 1
    return counts.select("word", (math.log(total) - F.log("n")).alias("cost"))


def split_name(name: str, known: Sequence[tuple[int, int, float]], unknown: float) -> list[str]:
    """The most probable words of a name.

    ``known`` holds (start, size, cost) of the known words inside it. Letters between them
    form words of their own, at the cost ``unknown`` for a word and ln(10) for each letter.
    """
    ends: list[list[tuple[int, float]]] = [[] for _ in range(len(name) + 1)]
    for start, size, cost in known:
        ends[start + size].append((start, cost))
    best, run = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(name) + 1):
        run = min(run, (best[end - 1][0] + unknown, end - 1))
        run = (run[0] + math.log(10), run[1])
        best.append(min([run, *((best[start][0] + cost, start) for start, cost in ends[end])]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def name_words(names: DataFrame, costs: DataFrame) -> DataFrame:
    """(name, words) of distinct names, each split into its most probable words."""
    size = F.char_length("name")
    inside = names.filter(size <= LONGEST_NAME).select(
        "name", F.explode(F.sequence(F.lit(0), size - 1)).alias("start")).select(
        "name", "start", F.explode(F.sequence(
            F.lit(1), F.least(F.lit(LONGEST_WORD), size - F.col("start")))).alias("size")).withColumn(
        "word", F.substring("name", F.col("start") + 1, F.col("size")))
    known = inside.join(costs, "word").groupBy("name").agg(
        F.collect_list(F.struct("start", "size", "cost")).alias("known"))
    unknown = costs.agg(F.max("cost")).first()[0] or 0.0

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([split_name(n, [(k["start"], k["size"], k["cost"]) for k in ks], unknown)
                          if ks is not None and len(n) <= LONGEST_NAME else [n] for n, ks in zip(name, found)])

    return names.join(known, "name", "left").select("name", split("name", "known").alias("words"))


def bayes_weights(tokens: DataFrame, seeds: Sequence[str]) -> tuple[np.ndarray, float]:
    """Log-odds of each hashed word and of any host, from (word, unwanted, hosts).

    The seed list itself counts as one unwanted host, so the model knows these words even
    if no host in the table has them.
    """
    bucket = F.pmod(F.crc32(F.col("word").cast("binary")), F.lit(BUCKETS)).alias("bucket")
    counts = np.zeros((2, BUCKETS))
    found = tokens.groupBy("unwanted", bucket).agg(F.count("host").alias("n")).toPandas()
    np.add.at(counts, (found["unwanted"].to_numpy(int), found["bucket"].to_numpy(int)), found["n"])
    np.add.at(counts[1], [zlib.crc32(word.encode()) % BUCKETS for word in seeds], 1)
    kinds = tokens.groupBy("unwanted").agg(F.countDistinct("host")).collect()
    hosts = {False: 1, True: 1} | {kind: n + kind for kind, n in kinds}
    used = np.count_nonzero(counts.sum(axis=0))
    shares = (counts + SMOOTHING) / (counts.sum(axis=1, keepdims=True) + SMOOTHING * max(used, 1))
    return np.log(shares[1] / shares[0]).astype("f4"), math.log(hosts[True] / hosts[False])


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               seeds: Sequence[str] = UNWANTED) -> DataFrame:
    """(page_id, host, path, rule, verdict, unwanted) for every page.

    The longest rule that fits decides; else naive Bayes does, whose log-odds are given as
    ``unwanted``. Both lists are short settings. A URL that is null or has no ``://`` has an
    empty host and path, fits no rule and is judged by the classifier's prior. Rows that
    repeat are judged alike, and each host counts once in training, however many pages it
    has. Null HTML adds no words. Other columns are not carried along.
    """
    host, path = F.col("host"), F.col("path")
    urls = pages.select("page_id", ascii_lower(url_part(F.col("url"), 1)).alias("host"),
                        url_part(F.col("url"), 2).alias("path"))
    names = urls.select("host").distinct().select("host", F.explode_outer(words_of(host)).alias("name"))
    split = name_words(names.filter("name is not null").select("name").distinct(), word_costs(pages, seeds))
    hosts = store(names.join(split, "name", "left").groupBy("host").agg(
        F.flatten(F.collect_list("words")).alias("words")).withColumn(
        "unwanted", F.arrays_overlap("words", F.array(*map(F.lit, seeds)))), "url_hosts")
    in_paths = urls.select("host", F.explode(words_of(path)).alias("word")).distinct()
    tokens = store(hosts.select("host", "unwanted", F.explode("words").alias("word")).unionByName(
        in_paths.join(hosts.select("host", "unwanted"), "host")).distinct(), "url_tokens")
    weights, prior = bayes_weights(tokens, seeds)

    @F.pandas_udf("double")
    def score(words: pd.Series) -> pd.Series:
        return pd.Series([float(sum(weights[zlib.crc32(w.encode()) % BUCKETS] for w in found)) for found in words])

    scores = store(hosts.select("host", score("words").alias("host_score")), "url_scores")
    judged = urls.join(scores, "host").select(
        "page_id", "host", "path", longest_rule(host, path, rules).alias("fit"),
        (F.col("host_score") + score(words_of(path)) + prior).alias("unwanted"))
    return judged.select("page_id", "host", "path", "fit.rule", F.coalesce(
        "fit.verdict", F.when(F.col("unwanted") > 0, "block").otherwise("allow")).alias("verdict"), "unwanted")


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to keep each page by its URL, and the rule that says so."""
    apply_session_conf(spark)
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
