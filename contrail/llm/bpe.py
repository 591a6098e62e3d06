"""Byte-level BPE encoding and decoding of whole texts as a tree reduction.

A text is halved until its parts are small. Each part is encoded between its first and
last stable cut, and keeps the text outside them. A stable cut is a space before a
character that is no white space: no match of the split pattern crosses it or looks
beyond it, so the tokens on either side depend on that side alone. Joining two neighbours
encodes the window between the last cut of the left one and the first cut of the right
one; without a cut the window grows up the tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import apply_session_conf

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
STABLE_CUT = re.compile(r" (?=\S)")
LEAF_CHARS = 1 << 14
LEAF_IDS = 1 << 14
REMEMBERED_WORDS = 1 << 17
ROWS_AT_ONCE = 256


def rank_file(name: str, folder: str | None = None) -> bytes:
    """A rank table of the tokenizer folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Words(dict):
    """Token ids (little-endian unsigned 32-bit) of words that follow a space."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) < 50:
            self[word] = ids
        return ids


class Part(NamedTuple):
    """An encoded stretch of text: ids between its stable cuts, and the text outside them.

    Without a stable cut, ``ids`` is None and ``head`` is the whole text. ``tail`` leaves
    out the space it starts with.
    """

    head: str
    ids: bytes | None = None
    tail: str = ""


def encode_part(words: Words, text: str) -> Part:
    head, *rest = STABLE_CUT.split(text)
    if not rest:
        return Part(head)
    tail = rest.pop()
    return Part(head, b"".join(map(words.__getitem__, rest)), tail)


def join_parts(words: Words, left: Part, right: Part) -> Part:
    if left.ids is None:
        return Part(left.head + right.head, right.ids, right.tail)
    if right.ids is None:
        return Part(left.head, left.ids, left.tail + right.head)
    window = words.encode(" " + left.tail + right.head)
    return Part(left.head, left.ids + window + right.ids, right.tail)


def reduce_text(words: Words, text: str, leaf: int) -> Part:
    if len(text) <= leaf:
        return encode_part(words, text)
    middle = len(text) // 2
    return join_parts(words, reduce_text(words, text[:middle], leaf),
                      reduce_text(words, text[middle:], leaf))


def encode_text(words: Words, text: str, leaf: int = LEAF_CHARS) -> bytes:
    """Ids of a text as little-endian unsigned 32-bit numbers."""
    part = reduce_text(words, text, leaf)
    if part.ids is None:
        return words.encode(part.head)
    return words.encode(part.head) + part.ids + words.encode(" " + part.tail)


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def words_of(ranks: bytes) -> Words:
    """The encoder of a rank table, built once in each Python worker."""
    return Words(tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                                   mergeable_ranks=token_bytes(ranks)))


def decode_ids(tokens: list[bytes], ids: list[int]) -> bytes:
    """The bytes of an id sequence, concatenated up a tree of halves."""
    if len(ids) <= LEAF_IDS:
        return b"".join(map(tokens.__getitem__, ids))
    middle = len(ids) // 2
    return decode_ids(tokens, ids[:middle]) + decode_ids(tokens, ids[middle:])


def encode_documents(documents: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids): token ids of each whole text; a null text has none."""
    doc_id = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = words_of(ranks)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                found = [encode_text(words, text or "") for text in rows["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.array(np.frombuffer(b"".join(found), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.ListArray.from_arrays(ends.astype("i4"), ids)], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids, data): the bytes that each id sequence stands for."""
    schema = encoded.select("doc_id", "ids").schema.add("data", "binary")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted(token_bytes(ranks), key=token_bytes(ranks).__getitem__)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                data = [decode_ids(tokens, ids or []) for ids in rows["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["ids"], pa.array(data, pa.binary())], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, schema)


def encode_and_decode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes."""
    apply_session_conf(spark)
    ranks = rank_file("byte_bpe_multi_50k.tiktoken")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    decoded = decode_documents(encode_documents(documents, ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
