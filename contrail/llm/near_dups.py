"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles, and documents with equal sets are joined first. Every
tree branches the distinct sets by minwise tokens: a node chooses a position of the sketch,
and sets with the same token there go to the same child. Members of small nodes are compared
with each other. Large nodes branch on in several ways until their parts are small: sets are
sorted by the nodes they would reach further down, and neighbours in that order are compared.
So no node is too large for a task, and near copies end up beside each other.

Comparisons start with the sketches. Only sets that may be similar, and that earlier trees
have not connected yet, are compared in full. Independent trees repeat the search: at a
similarity of 0.8 a tree of depth 3 brings a pair together with probability 0.51, sixteen
trees with 0.99999.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.graph import component_roots
from contrail.session import apply_session_conf
from contrail.sources.stored import store

SHINGLE_WORDS = 5
#: Trees are searched in two rounds; the first connects most copies, so the second skips them.
SKETCH, DEPTH, ROUNDS = 64, 3, (range(4), range(4, 16))
#: Nodes with more members branch on in this many ways, and this many levels deep at most.
SMALL_NODE, BRANCHES, LEVELS = 64, 4, 16
#: Words of 64 bits in which the documents to be compared are marked.
BIT_WORDS = 2**19
MIXERS = np.random.default_rng(11).integers(1, 2**63, (2, SKETCH), np.uint64) | np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the word sequences; a short text is one sequence."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words], np.uint64)
    size = min(SHINGLE_WORDS, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(words) - size + 1 + k]
    return np.unique(mixed)


def sketch(found: np.ndarray) -> np.ndarray:
    """The least value of the set under each of SKETCH random orders."""
    least = np.full(SKETCH, np.iinfo(np.uint32).max, np.uint32)
    for begin in range(0, len(found), 2048):
        part = found[begin:begin + 2048, None] ^ (found[begin:begin + 2048, None] >> np.uint64(31))
        mixed = part * MIXERS[0] + MIXERS[1]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIXERS[1]
        least = np.minimum(least, (mixed >> np.uint64(32)).astype(np.uint32).min(axis=0))
    return least.view(np.int32)


def document_sketches(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, key_a, key_b, sketch); equal keys mean equal sets."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                found = shingles(text or "")
                key = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), "<i8").tolist()
                rows.append((len(found), *key, sketch(found)))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]),
                 pa.array(columns[3], pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "key_a", "key_b", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(
        read, "doc_id long, n_shingles long, key_a long, key_b long, sketch array<int>")


def descend(node: np.ndarray, sketches: np.ndarray, levels: int) -> Iterator[np.ndarray]:
    """The nodes that sets reach below ``node``, level by level."""
    rows = np.arange(len(node))
    for _ in range(levels):
        token = sketches[rows, (node >> np.uint64(7)) % np.uint64(SKETCH)]
        node = (node ^ token) * np.uint64(0x9E3779B97F4A7C15)
        node = node ^ (node >> np.uint64(31))
        yield node


def tree_nodes(sets: DataFrame, trees: range) -> DataFrame:
    """Every set once for each tree, with its node at the depth of the tree."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                sketches = np.stack(frame["sketch"]).view(np.uint32).astype(np.uint64)
                for tree in trees:
                    *_, node = descend(np.full(len(frame), MIXERS[0][tree]), sketches, DEPTH)
                    yield frame[["doc_id", "component"]].assign(node=node.view(np.int64))

    return sets.mapInPandas(read, "doc_id long, component long, node long")


def sort_keys(nodes: DataFrame) -> DataFrame:
    """(node, path, doc_id, n_shingles, component, bits) of (set, node, n) rows.

    ``path`` orders the members of a node by the nodes they reach below it. Members of large
    nodes come once for each branch, with a node of its own. ``bits`` is a short sketch.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for branch in range(BRANCHES):
                part = frame if branch == 0 else frame[frame["n"] > SMALL_NODE]
                if part.empty:
                    continue
                sketches = np.stack(part["sketch"]).view(np.uint32)
                node = part["node"].to_numpy().view(np.uint64) ^ MIXERS[1][branch]
                steps = np.stack([(reached >> np.uint64(48)).astype(">u2") for reached in
                                  descend(node, sketches.astype(np.uint64), LEVELS)], axis=1)
                yield pd.DataFrame({
                    "node": node.view(np.int64), "path": [row.tobytes() for row in steps], "doc_id": part["doc_id"],
                    "n_shingles": part["n_shingles"], "component": part["component"],
                    "bits": [row.tobytes() for row in sketches.astype(np.uint8)]})

    return nodes.mapInPandas(read, "node long, path binary, doc_id long, n_shingles long, component long, bits binary")


def similar_in_sketch(rows: pd.DataFrame, similarity: float) -> np.ndarray:
    """Ids of the rows that may be similar to another row of another component.

    The limit lies four standard deviations of the estimate below the similarity.
    """
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(len(rows), SKETCH)
    size, component = rows["n_shingles"].to_numpy(), rows["component"].to_numpy()
    least = similarity * SKETCH - 4 * (similarity * (1 - similarity) * SKETCH) ** 0.5
    near = (bits[:, None] == bits).sum(axis=2) >= least
    near &= (component[:, None] != component) & (size[:, None] >= similarity * size) & (size >= similarity * size[:, None])
    return rows["doc_id"].to_numpy()[near.any(axis=1)]


def places_to_compare(sets: DataFrame, trees: range, similarity: float) -> DataFrame:
    """(block, doc_id): small blocks of sets to be compared in full.

    Only nodes that hold more than one component matter. Their members are sorted over all
    tasks, so a node may spread over several of them. A block is named by its members, so
    that trees which find the same ones give one block.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            nodes = frame["node"].to_numpy()
            starts = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1])) if len(nodes) else []
            blocks, ids = [], []
            for start, end in zip(starts, [*starts[1:], len(nodes)]):
                for block in np.array_split(np.arange(start, end), -(-(end - start) // SMALL_NODE)):
                    if len(block) > 1:
                        found = np.sort(similar_in_sketch(frame.iloc[block[0]:block[-1] + 1], similarity))
                        blocks += [xxhash.xxh3_64_intdigest(found.tobytes())] * len(found)
                        ids.append(found)
            if blocks:
                yield pd.DataFrame({"block": np.array(blocks, np.uint64).view(np.int64), "doc_id": np.concatenate(ids)})

    nodes = tree_nodes(sets, trees)
    mixed = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("component").alias("least"),
                                      F.max("component").alias("most")).filter("least < most")
    # Sketches are added once nodes of no interest are gone, so that few of them are moved.
    members = sort_keys(nodes.select("node", "doc_id").join(store(mixed.select("node", "n"), "near_dups"), "node")
                        .join(sets, "doc_id"))
    order = ["node", "path", "doc_id"]
    return members.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        read, "block long, doc_id long").distinct()


def likely_members(documents: DataFrame, places: DataFrame) -> DataFrame:
    """The documents that ``places`` names and a few more, chosen without moving any text.

    The ids are marked in a bit set of fixed size, which every task can hold.
    """
    slot = F.xxhash64("doc_id")
    word, bit = F.pmod(slot, F.lit(BIT_WORDS)).alias("word"), F.expr("1L << cast(xxhash64(doc_id) >>> 58 as int)")
    marks = places.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    return documents.select("doc_id", "text", word).join(F.broadcast(marks), "word") \
                    .filter(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits")


def compare(places: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """(a, b) links that connect what is similar within each block, on full sets.

    Links that would only repeat a connection made in the same block are left out.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                sets = [shingles(text or "").tobytes() for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["block"], part["doc_id"], pa.array(sets, pa.binary())],
                                                 ["block", "doc_id", "words"])

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id").drop_duplicates("doc_id")
        ids, sets = rows["doc_id"].to_numpy(), [np.frombuffer(w, np.uint64) for w in rows["words"]]
        root, links = np.arange(len(ids)), []
        sizes = np.array([len(s) for s in sets])
        for p in range(len(ids)):
            near = np.minimum(sizes, sizes[p]) >= similarity * np.maximum(sizes, sizes[p])
            for k in np.flatnonzero(near & (root != root[p])):
                if root[k] == root[p]:
                    continue
                both = np.concatenate([sets[p], sets[k]])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                if 100 * shared >= round(100 * similarity) * (len(both) - shared):
                    links.append((ids[p], ids[k]))
                    root[root == root[k]] = root[p]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    texts = likely_members(documents, places).join(places, "doc_id").select("block", "doc_id", "text")
    sets = texts.mapInArrow(read, "block long, doc_id long, words binary")
    return sets.groupBy("block").applyInPandas(link, "a long, b long")


def similar_documents(documents: DataFrame, similarity: float = 0.85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): near-duplicate groups of documents.

    Documents are linked if their shingle sets have a Jaccard similarity of ``similarity``
    or more; ``component_id`` is the smallest id that links reach, and that document is
    kept. Documents without words are linked with nothing. Rows that share an id are one
    document of the graph; rows without an id stay alone.
    """
    known = store(document_sketches(documents), "near_dups")
    sets = known.filter("n_shingles > 0 and doc_id is not null")
    first = store(sets.groupBy("key_a", "key_b").agg(
        F.min("doc_id").alias("first_id"), F.min_by("sketch", "doc_id").alias("sketch"),
        F.first("n_shingles").alias("n_shingles")), "near_dups")
    links = sets.join(first.select("key_a", "key_b", "first_id"), ["key_a", "key_b"]).select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    distinct = first.select(F.col("first_id").alias("doc_id"), "n_shingles", "sketch")
    roots = component_roots(links, "a", "b").withColumnRenamed("node", "doc_id")
    for trees in ROUNDS:
        labelled = store(distinct.join(roots, "doc_id", "left").select(
            "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"), "sketch"), "near_dups")
        # Stored, so that Spark knows its size and moves no texts if it is small enough to broadcast.
        places = store(places_to_compare(labelled, trees, similarity), "near_dups")
        found = store(compare(places, documents, similarity), "near_dups")
        # Earlier links are kept as stars around the smallest member.
        roots = component_roots(found.unionByName(roots.toDF("a", "b")), "a", "b").withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return known.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def group_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose five-word shingles are at least 85 % alike."""
    apply_session_conf(spark)
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
