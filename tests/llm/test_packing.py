from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from contrail.llm.packing import pack_best_fit, pack_documents, plan_best_fit


def best_fit_decreasing(lengths, capacity):
    """Sequences used when pieces are placed one at a time."""
    rooms, used = [], 0
    for length in sorted(lengths, reverse=True):
        k = bisect_left(rooms, length)
        room = rooms.pop(k) if k < len(rooms) else capacity
        used += k == len(rooms) and room == capacity
        insort(rooms, room - length)
    return len(rooms)


def test_plan_equals_one_at_a_time_placement():
    rng = random.Random(2)
    for capacity in (1, 10, 64, 1000):
        lengths = [min(capacity, 1 + int(rng.expovariate(3 / capacity))) for _ in range(3000)]
        plan = plan_best_fit(Counter(lengths), capacity)
        entries, places = defaultdict(list), defaultdict(list)
        for length, *place in plan:
            entries[length].append(place)
        for length, count in Counter(lengths).items():
            for rank in range(count):
                first_rank, first, per, offset = [e for e in entries[length] if e[0] <= rank][-1]
                nth = rank - first_rank
                places[first + nth // per].append((offset + nth % per * length, length))
        for pieces in places.values():
            ends = np.cumsum([0] + [length for _, length in sorted(pieces)])
            assert [offset for offset, _ in sorted(pieces)] == list(ends[:-1]) and ends[-1] <= capacity
        assert len(places) == best_fit_decreasing(lengths, capacity)


def test_documents_are_packed_whole(documents, folder, spark):
    rng = random.Random(4)
    texts = ["", None, "short text", "word " * 1023, "word " * 5000, "Zeile\n" * 700]
    texts += [" ".join(rng.choice(["alpha", "beta", "gamma's", "Δέλτα"]) for _ in range(rng.randrange(900))) for _ in range(150)]
    rows = [*enumerate(texts), (2, "short text")]
    found = pack_documents(spark, folder(documents=documents(rows))).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        first = len(ids) % 1024 or 1024
        cuts = [0, *range(first, len(ids) + 1, 1024)] if len(ids) > 1024 else [0, len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) == best_fit_decreasing([r.length for r in found], 1024)


def test_empty_table(spark):
    pieces = spark.createDataFrame([], "doc_id long, length long")
    assert pack_best_fit(pieces).collect() == []
