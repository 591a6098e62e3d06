from __future__ import annotations

import hashlib
import random

import tiktoken

from contrail.llm.bpe import (SPLIT_PATTERN, decode_ids, encode_and_decode_documents, encode_text,
                              rank_file, token_bytes, words_of)

TEXTS = ["", " ", "  ", "one", "they're here,  they'll\n\n  go ", "x\t y  \n z", "日本語のテキスト と 混ざる", "a" * 5000,
         " " * 3000, "1234 5678!?!? ...'s 'S", "end \x1c next \x85 and\xa0this", "<|endoftext|> is text", "🙂 🙂🙂"]


def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=token_bytes(ranks), special_tokens={})


def as_ints(data: bytes) -> list[int]:
    return [int.from_bytes(data[k:k + 4], "little") for k in range(0, len(data), 4)]


def test_any_leaf_size_gives_the_ids_of_the_whole_text():
    ranks = rank_file("byte_bpe_multi_50k.tiktoken")
    encoding, words, rng = plain(ranks), words_of(ranks), random.Random(5)
    mixed = ["".join(rng.choice([" ", " ", "\n", "'re", "ab", "é", "7", "..", "\t", "'"]) for _ in range(60))
             for _ in range(300)]
    for text in TEXTS + mixed:
        for leaf in (1, 2, 7, 10_000):
            assert as_ints(encode_text(words, text, leaf)) == encoding.encode_ordinary(text), (text, leaf)


def test_long_sequences_decode_to_their_bytes():
    ranks = rank_file("byte_bpe_multi_50k.tiktoken")
    tokens = sorted(token_bytes(ranks), key=token_bytes(ranks).__getitem__)
    text = "a long téxt " * 20_000
    assert decode_ids(tokens, plain(ranks).encode_ordinary(text)) == text.encode()


def test_documents_round_trip(documents, folder, spark):
    rows = list(enumerate([*TEXTS, None, "word " * 50_000]))
    found = encode_and_decode_documents(spark, folder(documents=documents(rows))).collect()
    encoding = plain(rank_file("byte_bpe_multi_50k.tiktoken"))
    expected = []
    for doc_id, text in rows:
        ids = encoding.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(tuple(r) for r in found) == expected
