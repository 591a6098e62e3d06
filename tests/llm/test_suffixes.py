from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from contrail.llm import suffixes
from contrail.llm.suffixes import remove_repeated_strings, repeated_starts, suffix_array


def test_suffix_array_matches_sorting():
    rng = np.random.default_rng(3)
    for letters, size in ((1, 40), (2, 300), (3, 500), (60, 900), (200, 50)):
        s = np.append(rng.integers(1, letters + 1, size), 0)
        assert suffix_array(s).tolist() == sorted(range(len(s)), key=lambda k: s[k:].tolist())
        windows = Counter(tuple(s[k:k + 4]) for k in range(len(s) - 3))
        expected = [k + 4 <= len(s) and windows[tuple(s[k:k + 4])] > 1 for k in range(len(s))]
        assert repeated_starts(s, 4).tolist() == expected


def brute_force(rows):
    texts = [(text or "").encode() for _, text in rows]
    count = Counter(data[k:k + 200] for data in texts for k in range(len(data) - 199))
    for (doc_id, _), data in zip(rows, texts):
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 199):
            if count[data[k:k + 200]] > 1:
                gone[k:k + 200] = True
        left = bytes(b for b, g in zip(data, gone) if not g)
        yield doc_id, len(data), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(left).hexdigest()


def test_matches_brute_force(documents, folder, spark):
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choice("abcdé fghij\n") for _ in range(n))
    passage, long_passage, exact = prose(230), prose(900), prose(700)
    rows = [(k, prose(rng.randrange(900)) + (passage if k % 3 == 0 else long_passage[k:k + 300]) + prose(rng.randrange(400)))
            for k in range(60)]
    rows += [(100, exact), (101, exact), (102, exact[:350] + "x" + exact[351:]), (103, "a" * 450), (104, "ab" * 150),
             (105, None), (106, ""), (107, prose(199)), (108, passage[:199]), (109, passage[:200]), (110, "xyz" * 67),
             (111, prose(300) + long_passage + prose(20) + long_passage), (100, exact), (None, exact)]
    found = remove_repeated_strings(spark, folder(documents=documents(rows))).collect()
    assert Counter(map(tuple, found)) == Counter(brute_force(rows))


def test_empty_table(documents, folder, spark):
    assert remove_repeated_strings(spark, folder(documents=documents([(1, "a")]).limit(0))).collect() == []


def test_frequent_passage_is_dealt_over_bounded_shards(documents, folder, spark, monkeypatch, tmp_path):
    """Some texts around the passage occur twice, so that shards have to agree on them."""
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    passage, ends = prose(210), [prose(150) for _ in range(40)]
    rows = [(k, prose(150) + passage + ends[k % 40]) for k in range(80)]
    rows += [(k, prose(150) + passage[:120] + ends[k % 40]) for k in range(80, 160)]
    shard, sizes = suffixes.repeats_in_shard, tmp_path / "sizes"
    sizes.mkdir()

    def measured(group):
        (sizes / str(group["content"].min())).write_text(str(group["data"].map(len).sum()))
        return shard(group)

    monkeypatch.setattr(suffixes, "SHARD_BYTES", 4000)
    monkeypatch.setattr(suffixes, "repeats_in_shard", measured)
    found = remove_repeated_strings(spark, folder(documents=documents(rows))).collect()
    assert Counter(map(tuple, found)) == Counter(brute_force(rows))
    assert max(int(f.read_text()) for f in sizes.iterdir()) < 5 * 4000
