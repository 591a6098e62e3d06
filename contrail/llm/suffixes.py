"""Removal of byte strings that repeat anywhere in the corpus, with suffix arrays.

Two equal windows of 200 bytes have the same least k-gram hash. So each text is cut into
runs of windows with one such anchor, and only runs whose anchor occurs again can hold a
repeated window. Equal runs are kept once, with their number. The others go to shards by
anchor, each of which is one string with a suffix array, built by induced sorting. Common
prefixes of neighbouring suffixes, computed in text order, tell which windows repeat.

A frequent passage gives its anchor more runs than one shard should hold. They are dealt
over several shards, and each tells the hashes of its distinct windows, so that counting
them finds the windows that repeat only across shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.bpe import ROWS_AT_ONCE
from contrail.session import apply_session_conf
from contrail.sources.stored import store

WINDOW, GRAM = 200, 16
SHARD_BYTES = 1 << 20
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64)
DOCUMENT = ["doc_id", "text_key"]


def window_anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """K-gram hashes of a text, and the least of them in each window."""
    grams = BYTE_VALUES[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8):
        grams = grams[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + grams[step:]
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    least, width, wanted = grams, 1, WINDOW - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return grams, least


def anchor_runs(data: bytes) -> tuple[np.ndarray, ...]:
    """(first, last, anchor, content, twice) of each run of windows with one anchor.

    ``content`` hashes the run's bytes; ``twice`` says that the anchor occurs in it again.
    """
    grams, least = window_anchors(data)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], len(least)) - 1
    anchor, span = least[first], WINDOW - GRAM + 1
    content = [xxhash.xxh3_64_intdigest(data[a:b + WINDOW]) for a, b in zip(first.tolist(), last.tolist())]
    twice = [np.count_nonzero(grams[a:b + span] == v) > 1 for a, b, v in zip(first.tolist(), last.tolist(), anchor)]
    return (first.astype("i4"), last.astype("i4"), anchor.view(np.int64),
            np.array(content, np.uint64).view(np.int64), np.array(twice))


def induce(s: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost rising ones in order.

    Goes through the buckets of first characters upwards to place falling suffixes, then
    downwards to place rising ones. All suffixes known in a bucket induce at once; those
    that land in the same bucket form the next wave.
    """
    counts = np.bincount(s)
    ends = np.cumsum(counts)
    starts, order = ends - counts, np.full(len(s), -1, np.int64)

    def spread(found: np.ndarray, edge: np.ndarray, side: int, wanted: bool) -> None:
        before = found[found > 0] - 1
        before = before[rising[before] == wanted]
        chars = s[before]
        by_char = np.argsort(chars, kind="stable")
        before, chars = before[by_char], chars[by_char]
        number = np.bincount(chars, minlength=len(edge))
        nth = np.arange(len(chars)) - (np.cumsum(number) - number)[chars]
        order[edge[chars] + side * nth] = before
        edge += side * number

    heads, cuts = starts.copy(), np.searchsorted(s[seeds], np.arange(len(counts) + 1))
    for c in np.flatnonzero(counts):
        done = starts[c]
        while done < heads[c]:
            done, wave = heads[c], order[done:heads[c]].copy()
            spread(wave, heads, 1, False)
        if cuts[c] < cuts[c + 1]:
            spread(seeds[cuts[c]:cuts[c + 1]], heads, 1, False)
    tails = ends - 1
    for c in np.flatnonzero(counts)[::-1]:
        done = ends[c] - 1
        while done > tails[c]:
            done, wave = tails[c], order[tails[c] + 1:done + 1][::-1].copy()
            spread(wave, tails, -1, True)
        spread(order[starts[c]:heads[c]][::-1].copy(), tails, -1, True)
    order[0] = len(s) - 1
    return order


def rank_sequences(names: np.ndarray, reach: int = 1) -> np.ndarray:
    """Ranks of all suffixes of a string of names; ranks pairs recursively until all differ."""
    if int(names.max()) == len(names) - 1:
        return names
    after = np.append(names[reach:] + 1, np.zeros(min(reach, len(names)), np.int64))
    _, ranks = np.unique(names * (len(names) + 1) + after, return_inverse=True)
    return rank_sequences(ranks, 2 * reach)


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Suffixes in order. ``s`` ends with its only 0, the least character."""
    n = len(s)
    differs = np.append(s[:-1] != s[1:], True)
    following = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    rising = np.append(s[:-1] < s[1:], True)[following]
    leftmost = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    rough = induce(s, rising, leftmost[np.argsort(s[leftmost], kind="stable")])
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    rough = rough[is_leftmost[rough]]
    length = np.zeros(n + 1, np.int64)
    length[leftmost] = np.append(np.diff(leftmost), 0) + 1
    a, b = rough[:-1], rough[1:]
    same = length[a] == length[b]
    left, k = np.flatnonzero(same), 0
    while len(left):
        equal = s[a[left] + k] == s[b[left] + k]
        same[left[~equal]] = False
        k += 1
        left = left[equal & (length[a[left]] > k)]
    names = np.zeros(n, np.int64)
    names[rough] = np.append(0, np.cumsum(~same))
    return induce(s, rising, leftmost[np.argsort(rank_sequences(names[leftmost]))])


def repeated_starts(s: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` characters from each position on also start elsewhere.

    Common prefixes are computed in text order: where a suffix and its neighbour both follow
    those of the position before, their prefix is one shorter; only the others are compared.
    """
    order = suffix_array(s)
    neighbour = np.full(len(s), -1, np.int64)
    neighbour[order[1:]] = order[:-1]
    fresh = np.flatnonzero(neighbour != np.append(-2, neighbour[:-1]) + 1)
    fresh = fresh[neighbour[fresh] >= 0]
    common, wide = np.zeros(len(s), np.int64), np.append(s, np.full(32, -1))
    left = fresh
    while len(left):
        at = left + common[left]
        other = neighbour[left] + common[left]
        equal = wide[at[:, None] + np.arange(16)] == wide[other[:, None] + np.arange(16)]
        more = np.where(equal.all(axis=1), 16, equal.argmin(axis=1))
        common[left] += more
        left = left[more == 16]
    source = np.zeros(len(s), np.int64)
    source[fresh] = fresh
    source = np.maximum.accumulate(source)
    repeated = (common[source] - (np.arange(len(s)) - source) >= length) & (neighbour >= 0)
    repeated[neighbour[repeated]] = True
    return repeated


def spans_of(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"a": int(a), "b": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


def repeats_in_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """(anchor, content, spans, hashes, starts): repeated windows of each run.

    ``spans`` holds their first and last starts. If the anchor has runs in other shards too,
    ``hashes`` holds each distinct window of this shard once, and ``starts`` its place in the
    run, or -1 if the window is known to repeat.
    """
    rows = rows.sort_values(["anchor", "content"])
    text = np.frombuffer(b"".join(data + b"\0" for data in rows["data"]), np.uint8).astype(np.int64) + 2
    ends = np.cumsum(rows["data"].map(len).to_numpy() + 1)
    text[ends - 1] = 1
    repeated = repeated_starts(np.append(text, 0), WINDOW)
    found, told = [], set()
    for end, anchor, data, n, parts in zip(ends, rows["anchor"], rows["data"], rows["n"], rows["parts"]):
        flags = repeated[end - 1 - len(data):end - WINDOW] | (n > 1)
        hashes, starts = [], []
        for k, again in enumerate(flags.tolist() if parts > 1 else []):
            window = xxhash.xxh3_64_intdigest(data[k:k + WINDOW])
            if not again or (anchor, window) not in told:
                hashes.append(window)
                starts.append(-1 if again else k)
            if again:
                told.add((anchor, window))
        found.append((spans_of(flags), np.array(hashes, np.uint64).view(np.int64), np.array(starts, np.int32)))
    spans, hashes, starts = zip(*found)
    return pd.DataFrame({"anchor": rows["anchor"].to_numpy(), "content": rows["content"].to_numpy(),
                         "spans": spans, "hashes": hashes, "starts": starts})


def repeats_across_shards(compared: DataFrame) -> DataFrame:
    """(anchor, content, spans): windows that are single in their shard but not in all."""
    windows = compared.filter(F.size("hashes") > 0).select(
        "anchor", "content", F.explode(F.arrays_zip("hashes", "starts")).alias("w"))
    single = F.col("w.starts") >= 0
    # A window is single in a shard at most once, so a list holds at most one place a shard.
    places = windows.groupBy("anchor", F.col("w.hashes").alias("hash")).agg(
        F.count("*").alias("shards"), F.collect_list(F.when(single, F.struct("content", "w.starts"))).alias("places"),
        F.max(~single).alias("known"))
    return places.filter("shards > 1 or known").select("anchor", F.explode("places").alias("p")) \
        .groupBy("anchor", "p.content").agg(F.collect_list(F.struct(
            F.col("p.starts").alias("a"), F.col("p.starts").alias("b"))).alias("spans"))


def document_runs(documents: DataFrame) -> DataFrame:
    """The anchor runs of every text of 200 bytes or more."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), ROWS_AT_ONCE):
                part, of, keys, runs = batch.slice(begin, ROWS_AT_ONCE), [], [], []
                for k, data in enumerate(part["data"].to_pylist()):
                    if len(data) >= WINDOW:
                        runs.append(anchor_runs(data))
                        of.append(np.full(len(runs[-1][0]), k))
                if runs:
                    of = pa.array(np.concatenate(of))
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(of), part["text_key"].take(of),
                         *(pa.array(np.concatenate(column)) for column in zip(*runs))],
                        [*DOCUMENT, "first", "last", "anchor", "content", "twice"])

    return documents.select(*DOCUMENT, "data").mapInArrow(
        read, "doc_id long, text_key long, first int, last int, anchor long, content long, twice boolean")


def run_contents(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """(anchor, content, n, parts, data): the bytes of the given runs."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(begin, ROWS_AT_ONCE)
                found = {(r["anchor"], r["content"]): (r["n"], r["parts"], data[r["first"]:r["last"] + WINDOW])
                         for data, own in zip(part["data"].to_pylist(), part["runs"].to_pylist()) for r in own}
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array([k[0] for k in found], pa.int64()),
                    "content": pa.array([k[1] for k in found], pa.int64()),
                    "n": pa.array([v[0] for v in found.values()], pa.int64()),
                    "parts": pa.array([v[1] for v in found.values()], pa.int64()),
                    "data": pa.array([v[2] for v in found.values()], pa.binary())})

    own = runs.groupBy(*[F.col(c).alias(f"of_{c}") for c in DOCUMENT]).agg(
        F.collect_list(F.struct("anchor", "content", "n", "parts", "first", "last")).alias("runs"))
    found = documents.join(own, same_document()).select("data", "runs").mapInArrow(
        read, "anchor long, content long, n long, parts long, data binary")
    return found


def same_document():
    return (F.col("text_key") == F.col("of_text_key")) & F.col("doc_id").eqNullSafe(F.col("of_doc_id"))


def drop_repeated_strings(documents: DataFrame) -> DataFrame:
    """(doc_id, data, removed): the bytes of each text, and the merged spans to remove.

    Every byte goes that is covered by a string of 200 bytes which also starts anywhere
    else, in the same or in another document. Strings are judged on the input. A null text
    is an empty one. Rows with equal ids, or equal in all columns, are separate documents.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = documents.select("doc_id", F.xxhash64(data).alias("text_key"), data.alias("data"))
    runs = store(document_runs(texts), "suffixes")
    again = runs.groupBy("anchor").agg(F.count("*").alias("runs"), F.max("twice").alias("any_twice")) \
                .filter("runs > 1 or any_twice").select("anchor")
    shared = store(runs.join(again, "anchor"), "suffixes")
    kinds = shared.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.max("twice").alias("twice"), F.min_by(
            F.struct(*DOCUMENT, "first", "last"), F.struct("text_key", "doc_id", "first")).alias("at"))
    length = F.col("at.last") - F.col("at.first") + WINDOW
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("twice").alias("any_twice"),
                                        F.sum(length).alias("bytes"))
    kinds = store(kinds.join(mixed, "anchor").select(
        "anchor", "content", "n", "at.*", F.ceil(F.col("bytes") / SHARD_BYTES).alias("parts"), (F.col("any_twice") | (F.col("kinds") > 1)).alias("differ")), "suffixes")
    size = kinds.filter("differ").agg(F.sum(F.col("last") - F.col("first") + WINDOW)).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    part = F.pmod(F.xxhash64("content"), F.col("parts"))
    compared = store(run_contents(texts, kinds.filter("differ"))
                     .groupBy(F.pmod(F.xxhash64("anchor", part), F.lit(shards)).alias("shard"))
                     .applyInPandas(repeats_in_shard, "anchor long, content long, spans array<struct<a: int, b: int>>, "
                                                      "hashes array<long>, starts array<int>"), "suffixes")
    equal = kinds.filter("not differ").select("anchor", "content", F.array(F.struct(
        F.lit(0).alias("a"), (F.col("last") - F.col("first")).alias("b"))).alias("spans"))
    spans = compared.select("anchor", "content", "spans").unionByName(equal) \
        .unionByName(repeats_across_shards(compared)).filter(F.size("spans") > 0)
    found = shared.select(*DOCUMENT, "first", "anchor", "content").distinct().join(spans, ["anchor", "content"])
    removed = found.groupBy(*[F.col(c).alias(f"of_{c}") for c in DOCUMENT]).agg(F.flatten(F.collect_list(
        F.transform("spans", lambda s: F.struct((F.col("first") + s.a).alias("a"),
                                                (F.col("first") + s.b + WINDOW).alias("b"))))).alias("removed"))
    return texts.join(removed, same_document(), "left").select("doc_id", "data", "removed")


def cut_out(data: bytes, spans: list[dict[str, int]]) -> tuple[bytes, int]:
    """What is left of ``data``, and the number of maximal removed runs."""
    kept, end, runs = [], 0, 0
    for span in sorted(spans, key=lambda s: s["a"]):
        if span["a"] > end or not runs:
            kept.append(data[end:span["a"]])
            runs += 1
        end = max(end, span["b"])
    return b"".join([*kept, data[end:]]), runs


def remove_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes before and removed, removed runs, and a digest of the rest."""
    apply_session_conf(spark)
    found = drop_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, spans in zip(batch["data"].to_pylist(), batch["removed"].to_pylist()):
                left, runs = cut_out(data, spans or [])
                rows.append((len(data), len(data) - len(left), runs, hashlib.sha256(left).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                    [pa.int64(), pa.int64(), pa.int64(), pa.string()]))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return found.mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
