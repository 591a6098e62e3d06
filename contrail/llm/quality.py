"""Quality classifier by co-training on two views of a document.

One classifier reads the words, the other the page's metadata: language, source, size and
layout. Both start from labelled documents. In each round, every other document that one view
is sure about teaches the other view. These pseudo-labels are gathered in the tasks as counts
per feature, so what reaches the next fit covers the whole corpus and never grows beyond the
number of features. A last fit on held-out labels weighs and calibrates the two views, and
the result scores every document.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import apply_session_conf

FEATURES = 1 << 17
ROUNDS = 3
SURE = 0.95
PAGE = ["text", "lang", "source"]


def powers(base: int, size: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    found = np.ones(size, np.uint64)
    found[1:] = base
    return np.multiply.accumulate(found)


class Spans:
    """Hashes of any spans of a byte string, from sums over its prefixes."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(self.BASE, len(data)), out=self.sums[1:])
        self.back = powers(pow(self.BASE, -1, 1 << 64), len(data) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, kind: int) -> np.ndarray:
        """One well mixed number for each span, different for each kind of feature."""
        found = (self.sums[ends] - self.sums[starts]) * self.back[starts] + np.uint64(kind)
        for shift in (32, 29):
            found = (found ^ (found >> np.uint64(shift))) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


def byte_set(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))


LOWER = np.arange(256, dtype=np.uint8) + 32 * byte_set(string.ascii_uppercase.encode()).astype(np.uint8)
BLANK, CAPITAL = byte_set(b" \t\n\v\f\r"), byte_set(string.ascii_uppercase.encode())
EDGE = BLANK | byte_set(b".,;:!?\"'()")
LETTER = byte_set(string.ascii_letters.encode()) | (np.arange(256) > 127)
MARK = byte_set(b"!#$%&*|<>")
#: Bytes of text that are read at a time; a longer text is read on its own.
CHUNK_BYTES = 1 << 20


def split_rows(keys: np.ndarray, size: int) -> list[np.ndarray]:
    """The distinct feature numbers of each document, from (document, feature) keys."""
    keys = np.sort(keys)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return np.split((keys % FEATURES).astype(np.int32), np.searchsorted(keys, np.arange(1, size) * FEATURES))


def word_features(data: np.ndarray, ends: np.ndarray, spans: Spans) -> list[np.ndarray]:
    """Distinct words in lower case, how they begin, so that inflected forms share a feature, and how words end."""
    blank = np.concatenate([[True], BLANK[data], [True]])
    starts, stops = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    document = np.searchsorted(ends, starts, "right")
    inner = np.concatenate([np.flatnonzero(~EDGE[data]), [len(data)]])
    first = inner[np.searchsorted(inner, starts)]
    last = inner[np.searchsorted(inner, stops) - 1] + 1
    word, long = first < stops, (first < stops) & (last - first > 3)
    odd = ~LETTER[data[stops - 1]]
    found = [(document[word], spans.hashes(first[word], last[word], 1)),
             (document[long], spans.hashes(first[long], first[long] + 3, 2)),
             (document[odd], spans.hashes(np.maximum(starts, stops - 2)[odd], stops[odd], 3))]
    return split_rows(np.concatenate([d * FEATURES + (h % np.uint64(FEATURES)).astype(np.int64) for d, h in found]), len(ends))


def page_features(data: np.ndarray, ends: np.ndarray, spans: Spans, langs: list, sources: list) -> list[np.ndarray]:
    """Language, source, size and layout in coarse steps."""
    starts = np.concatenate([[0], ends[:-1]])

    def count(hits: np.ndarray) -> np.ndarray:
        before = np.concatenate([[0], np.cumsum(hits)])
        return before[ends] - before[starts]

    # Every text ends with a line break of its own.
    stops = np.flatnonzero(data == 10)
    document = np.searchsorted(ends, stops, "right")
    lines = np.bincount(document, minlength=len(ends))
    texts = spans.hashes(np.concatenate([[0], stops[:-1] + 1]), stops, 4) if len(stops) else np.zeros(0, np.uint64)
    order = np.lexsort([texts, document])
    again = (np.diff(document[order]) == 0) & (np.diff(texts[order]) == 0)
    same = np.bincount(document[order][1:][again], minlength=len(ends))
    size = count((data & 0xC0) != 0x80)
    shares = {"upper": count(CAPITAL[data]), "lines": lines * 20, "same": same * 20, "space": count(data == 32) * 2,
              "marks": count(MARK[data])}
    steps = {name: (10 * np.minimum(1, part / size) ** 0.5).astype(int) for name, part in shares.items()}
    names = [[f"lang {lang}", f"source {source}", f"size {int(2 * math.log2(n))}", *(f"{k} {v[i]}" for k, v in steps.items())]
             for i, (lang, source, n) in enumerate(zip(langs, sources, size))]
    return [np.unique([zlib.crc32(f.encode("utf-8", "replace")) % FEATURES for f in row]) for row in names]


def both_views(texts: list, langs: list, sources: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of each document by its words and by its page; null texts are read as empty ones."""
    texts = [(t or "").encode("utf-8", "replace") + b"\n" for t in texts]
    chunk = np.cumsum([0, *map(len, texts)])[:-1] // CHUNK_BYTES
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(chunk)) + 1):
        if len(part):
            rows = slice(part[0], part[-1] + 1)
            data, ends = np.frombuffer(b"".join(texts[rows]), np.uint8), np.cumsum([len(t) for t in texts[rows]])
            spans = Spans(LOWER[data])
            yield from zip(word_features(data, ends, spans), page_features(data, ends, spans, langs[rows], sources[rows]))


class Rows:
    """Sparse binary rows for a logistic regression."""

    def __init__(self, rows: list[list[int]]):
        self.rows = rows
        self.ids = np.concatenate([np.array(r, np.int64) for r in rows])
        self.of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.of, weights[self.ids], len(self.rows))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return weights[-1] + self.sums(weights)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_odds(taught: np.ndarray) -> np.ndarray:
    """How far each feature speaks for a good document, from its counts in bad and good ones.

    The last column counts the documents. Features never seen say nothing, nor does anything
    while one of the two classes is empty.
    """
    documents = taught[:, -1:]
    if not documents.all():
        return np.zeros(FEATURES)
    bad, good = np.log((taught[:, :-1] + documents / documents.sum()) / documents)
    return good - bad


def fit(rows: Rows, labels: np.ndarray, taught: np.ndarray, steps: int = 200, penalty: float = 3e-4) -> np.ndarray:
    """Weights of a logistic regression, the last one for the constant, by Adam.

    What the other view ``taught`` enters as one more column, the sum of a row's log odds. The
    penalty keeps words of single documents from explaining their labels.
    """
    odds = log_odds(taught)
    hint = rows.sums(odds)
    middle, spread = hint.mean(), hint.std() or 1.0
    hint = (hint - middle) / spread
    weights, mean, square = (np.zeros(FEATURES + 2) for _ in range(3))
    for step in range(1, steps + 1):
        error = (sigmoid(rows.scores(weights) + weights[-2] * hint) - labels) / len(labels)
        slope = np.concatenate([np.bincount(rows.ids, error[rows.of], FEATURES), [error @ hint, error.sum()]])
        slope += penalty * weights
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        weights -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    lean = weights[-2] / spread
    return np.append(weights[:-2] + lean * odds, weights[-1] - lean * middle)


def blend_views(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The three numbers that combine the scores of both views into one logit."""
    scores = np.column_stack([scores, np.ones(len(labels))])
    blend, step = np.zeros(3), 4 * len(labels) / np.linalg.eigvalsh(scores.T @ scores)[-1]
    for _ in range(2000):
        blend += step * scores.T @ (labels - sigmoid(scores @ blend)) / len(labels)
    return blend


def training_rows(documents: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """(doc_id, good, words, page) of up to ``sample`` labelled documents, one row for each id."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min(good.cast("double")).alias("good"))
    chosen = known.join(documents.select("doc_id"), "doc_id", "left_semi").orderBy(
        F.xxhash64("doc_id", F.lit(5)), "doc_id").limit(sample)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            views = list(both_views(*([r["page"][name] for r in rows] for name in PAGE)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": [r["doc_id"] for r in rows], "good": pa.array([r["good"] for r in rows], pa.float64()),
                "words": pa.array([words for words, _ in views], pa.list_(pa.int32())),
                "page": pa.array([page for _, page in views], pa.list_(pa.int32()))})

    # At most ``sample`` ids and numbers, whatever the size of the corpus.
    rows = documents.select("doc_id", F.struct(*PAGE).alias("page")).join(F.broadcast(chosen), "doc_id")
    return rows.groupBy("doc_id", "good").agg(F.min("page").alias("page")).mapInArrow(
        read, "doc_id long, good double, words array<int>, page array<int>")


def gather_pseudo_labels(documents: DataFrame, weights: list[np.ndarray]) -> np.ndarray:
    """Counts by view, class and feature of all documents that the other view is sure about.

    The last column counts the documents. Each task adds up its own documents, so a task sends
    at most one row for each view, class and feature.
    """
    weights = [w.astype("f4") for w in weights]

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2, FEATURES + 1), np.int64)
        for batch in batches:
            for views in both_views(*(batch[name].to_pylist() for name in PAGE)):
                for v, (ids, w) in enumerate(zip(views, weights)):
                    chance = sigmoid(w[-1] + w[ids].sum())
                    if max(chance, 1 - chance) >= SURE:
                        counts[1 - v, int(chance > 0.5), views[1 - v]] += 1
                        counts[1 - v, int(chance > 0.5), FEATURES] += 1
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cell": cells, "documents": counts.ravel()[cells]})

    found = documents.select(*PAGE).mapInArrow(teach, "cell long, documents long").groupBy(
        "cell").agg(F.sum("documents").alias("documents")).toPandas()
    counts = np.zeros(4 * (FEATURES + 1))
    counts[found["cell"].to_numpy(np.int64)] = found["documents"]
    return counts.reshape(2, 2, FEATURES + 1)


def co_train(documents: DataFrame, views: list[list[list[int]]], labels: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of each view, and the three numbers that combine their scores.

    ``views`` and ``labels`` describe the labelled documents, ``documents`` are all others. A
    fifth of the labelled rows is held out to calibrate the views.
    """
    held = np.arange(len(labels)) % 5 == 0
    split = [[Rows([row for row, out in zip(view, held) if out == part]) for part in (False, True)] for view in views]
    taught = np.zeros((2, 2, FEATURES + 1))
    for round_number in range(ROUNDS):
        if round_number:
            taught = gather_pseudo_labels(documents, weights)
        weights = [fit(first, labels[~held], t) for (first, _), t in zip(split, taught)]
    scores = np.stack([rest.scores(w) for (_, rest), w in zip(split, weights)], axis=1)
    return weights, blend_views(scores, labels[held])


def classify_documents(documents: DataFrame, labels: DataFrame, sample: int = 6000) -> DataFrame:
    """(row, word_score, page_score, quality, kept) for every document.

    A document is good if its label says so and it is not toxic. ``sample`` bounds the labelled
    rows that the classifiers are fitted on; all other documents can give pseudo-labels, and
    every document is scored. ``row`` is a struct of the input columns. Null texts are read as
    empty ones. Rows that repeat an id teach once and are scored each. Without labels of both
    classes nothing can be learnt, and every document is kept with null scores. An empty table
    gives an empty result.
    """
    rows = documents.select(F.struct("*").alias("row"))
    # Shuffled alike each time, so that no pattern in the ids decides which rows are held out.
    found = training_rows(documents, labels, sample).toPandas().sort_values("doc_id").sample(frac=1, random_state=5)
    if found["good"].nunique() < 2:
        unknown = F.lit(None).cast("double")
        return rows.select("row", unknown.alias("word_score"), unknown.alias("page_score"),
                           unknown.alias("quality"), F.lit(True).alias("kept"))
    fitted = documents.sparkSession.createDataFrame([(int(k),) for k in found["doc_id"]], "doc_id long")
    others = documents.select("doc_id", *PAGE).join(F.broadcast(fitted), "doc_id", "left_anti")
    (words, page), blend = co_train(others, [[list(r) for r in found["words"]], [list(r) for r in found["page"]]],
                                    found["good"].to_numpy())
    words, page = words.astype("f4"), page.astype("f4")

    @F.pandas_udf("word_score double, page_score double")
    def score(text, lang, source):
        import pandas as pd
        read = list(both_views(list(text), list(lang), list(source)))
        return pd.DataFrame({"word_score": [float(words[-1] + words[ids].sum()) for ids, _ in read],
                             "page_score": [float(page[-1] + page[ids].sum()) for _, ids in read]})

    scored = rows.withColumn("s", score("row.text", "row.lang", "row.source"))
    logit = F.col("s.word_score") * float(blend[0]) + F.col("s.page_score") * float(blend[1]) + float(blend[2])
    return scored.select("row", "s.word_score", "s.page_score", (1 / (1 + F.exp(-logit))).alias("quality"),
                         (logit >= 0).alias("kept"))


def score_document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document as both views see it, and whether it is kept."""
    apply_session_conf(spark)
    scored = classify_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.select("row.doc_id", "word_score", "page_score", "quality", "kept")
