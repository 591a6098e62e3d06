"""Personal data in whole texts: exact patterns and a character-level tagger.

Patterns find well-formed addresses and numbers. A bidirectional LSTM with CRF transitions,
trained in numpy on spans that the patterns label and on rewritten forms of them, adds
those written in other ways. A span of any kind holds a digit or an at sign, so only windows
with such a character can hold one; all others are decided without the model. Windows
overlap by half, and their spans are reconciled over the whole text.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import apply_session_conf
from contrail.sources.stored import store

KINDS = ("email", "ip", "card", "phone")
LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")

WINDOW, STRIDE = 96, 48
HIDDEN, CHARS = 20, 100
TAGS = 1 + 2 * len(KINDS)
SURE = 0.6
WINDOWS_AT_ONCE = 512

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(map(int, reversed(digits))):
        total += digit if k % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; looks only between one at sign and the next."""
    begin = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > begin and text[start - 1] in LOCAL_CHARS:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        at += 1
        if found:
            yield start, found.end()
            at = found.end()
        begin = at


def valid(kind: int, found: str) -> bool:
    """Whether a number or address of a kind can be real."""
    digits = re.sub(r"[^0-9]", "", found)
    if kind == 0:
        return "@" in found and "." in found
    if kind == 1:
        parts = re.findall(r"[0-9]+", found)
        return len(parts) == 4 and all(int(part[-9:]) <= 255 and len(part.lstrip("0")) <= 3 for part in parts)
    if kind == 2:
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of well-formed personal data, in order of kind and start."""
    if not TELLING.search(text):
        return []
    spans = [(0, *span) for span in emails(text)]
    for kind, pattern in ((1, ADDRESS), (2, CARD), (3, PHONE)):
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return spans


def char_ids(text: str) -> np.ndarray:
    """0 pads; digits, letters and ASCII signs stay apart, all other characters are alike."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    return np.where((codes >= 32) & (codes < 127), codes - 30, 1)


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Bidirectional LSTM over characters, with CRF transitions between tags."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype("f4")
        self.w = {"out": draw(2 * HIDDEN, TAGS), "bias": np.zeros(TAGS, "f4"), "move": np.zeros((TAGS, TAGS), "f4")}
        for side in "ab":
            self.w["in" + side], self.w["re" + side] = draw(CHARS, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN)
            self.w["in" + side][:, :HIDDEN] += 1

    def run(self, side: str, ids: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one direction: forget, input and output gates, then the new value."""
        h = c = np.zeros((len(ids), HIDDEN), "f4")
        states, tape = np.empty((*ids.shape, HIDDEN), "f4"), []
        for t in range(ids.shape[1]):
            z = self.w["in" + side][ids[:, t]] + h @ self.w["re" + side]
            gates, new = 1 / (1 + np.exp(-z[:, :3 * HIDDEN])), np.tanh(z[:, 3 * HIDDEN:])
            f, i, o = np.split(gates, 3, axis=1)
            before, c = c, f * c + i * new
            tape.append((h, before, f, i, o, new, np.tanh(c)))
            h = states[:, t] = o * tape[-1][-1]
        return states, tape

    def run_back(self, side: str, ids: np.ndarray, tape: list, slope: np.ndarray, out: dict) -> None:
        dh = dc = np.zeros((len(ids), HIDDEN), "f4")
        down, states = np.empty((*ids.shape, 4 * HIDDEN), "f4"), np.stack([step[0] for step in tape], axis=1)
        for t in reversed(range(ids.shape[1])):
            _, before, f, i, o, new, c = tape[t]
            dh = dh + slope[:, t]
            dc = dc + dh * o * (1 - c * c)
            dz = down[:, t] = np.concatenate([dc * before * f * (1 - f), dc * new * i * (1 - i), dh * c * o * (1 - o),
                                 dc * i * (1 - new * new)], axis=1)
            dh, dc = dz @ self.w["re" + side].T, dc * f
        flat = down.reshape(-1, 4 * HIDDEN)
        out["in" + side] = np.eye(CHARS, dtype="f4")[ids.ravel()].T @ flat
        out["re" + side] = states.reshape(-1, HIDDEN).T @ flat

    def emissions(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        (a, tape_a), (b, tape_b) = self.run("a", ids), self.run("b", ids[:, ::-1])
        states = np.concatenate([a, b[:, ::-1]], axis=2)
        return states @ self.w["out"] + self.w["bias"], states, (tape_a, tape_b)

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Posterior of each tag, and expected transition counts."""
        move, n = self.w["move"], scores.shape[1]
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, n):
            ahead[:, t] += log_sum(ahead[:, t - 1, :, None] + move, 1)
        for t in reversed(range(n - 1)):
            back[:, t] = log_sum(move + (scores[:, t + 1] + back[:, t + 1])[:, None], 2)
        total = log_sum(ahead[:, -1], 1)[:, None, None]
        pairs = ahead[:, :-1, :, None] + move + (scores + back)[:, 1:, None]
        return np.exp(ahead + back - total), np.exp(pairs - total[..., None]).sum(axis=(0, 1))

    def train(self, ids: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 32, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(ids), batch)
            x, gold = ids[rows], tags[rows]
            scores, states, (tape_a, tape_b) = self.emissions(x)
            chance, pairs = self.marginals(scores)
            slope = (chance - np.eye(TAGS, dtype="f4")[gold]).astype("f4") / batch
            np.subtract.at(pairs, (gold[:, :-1], gold[:, 1:]), 1)
            out = {k: np.zeros_like(v) for k, v in self.w.items()}
            out["move"], out["bias"] = pairs / batch, slope.sum(axis=(0, 1))
            out["out"] = np.tensordot(states, slope, ((0, 1), (0, 1)))
            down = slope @ self.w["out"].T
            self.run_back("a", x, tape_a, down[..., :HIDDEN], out)
            self.run_back("b", x[:, ::-1], tape_b, down[:, ::-1, HIDDEN:], out)
            for k, weights in self.w.items():
                change = np.clip(out[k], -1, 1)
                mean[k] += 0.1 * (change - mean[k])
                square[k] += 0.01 * (change * change - square[k])
                weights -= 0.02 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best tag sequence of each window, and the posterior of each of its tags."""
        scores, _, _ = self.emissions(ids)
        best, origins = scores[:, 0], []
        for t in range(1, ids.shape[1]):
            reach = best[:, :, None] + self.w["move"]
            origins.append(reach.argmax(axis=1))
            best = reach.max(axis=1) + scores[:, t]
        path = [best.argmax(axis=1)]
        for origin in reversed(origins):
            path.append(origin[np.arange(len(ids)), path[-1]])
        tags = np.stack(path[::-1], axis=1)
        return tags, np.take_along_axis(self.marginals(scores)[0], tags[..., None], 2)[..., 0]


def telling_windows(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an at sign, and of those beside them."""
    last = max(0, -(-(len(text) - WINDOW) // STRIDE))
    near = {m.start() // STRIDE for m in TELLING.finditer(text)}
    found = {min(k + beside, last) for k in near for beside in (-2, -1, 0, 1)}
    return sorted(k * STRIDE for k in found if k >= 0)


def padded(text: str, start: int) -> np.ndarray:
    row = np.zeros(WINDOW, np.int64)
    ids = char_ids(text[start:start + WINDOW])
    row[:len(ids)] = ids
    return row


def tagged_spans(tags: np.ndarray, chance: np.ndarray) -> Iterator[tuple[float, int, int, int]]:
    """(confidence, kind, start, end) of the tag runs."""
    starts = np.flatnonzero(tags % 2 == 1)
    for start in starts:
        end = start + 1
        while end < len(tags) and tags[end] == tags[start] + 1:
            end += 1
        yield float(chance[start:end].min()), int(tags[start] - 1) // 2, int(start), int(end)


def model_spans(tagger: Tagger, texts: list[str], taken: list[list[Span]]) -> list[list[Span]]:
    """Spans that the tagger adds to each text, given those the patterns found.

    Windows overlap by half; each character takes its tag from the window in which it lies
    further inside, so spans longer than the overlap are read in one piece. Of spans that
    overlap, the surest one in the whole text stays.
    """
    windows = [(k, start) for k, text in enumerate(texts) for start in telling_windows(text)]
    read: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    before = (-1, 0)
    for at in range(0, len(windows), WINDOWS_AT_ONCE):
        some = windows[at:at + WINDOWS_AT_ONCE]
        tags, chance = tagger.decode(np.stack([padded(texts[k], start) for k, start in some]))
        for row, (k, start) in enumerate(some):
            if k not in read:
                read[k] = np.zeros(len(texts[k]) + WINDOW, np.int8), np.zeros(len(texts[k]) + WINDOW, np.float32)
            skip = STRIDE // 2 if before == (k, start - STRIDE) else 0
            for whole, part in zip(read[k], (tags, chance)):
                whole[start + skip:start + WINDOW] = part[row, skip:]
            before = (k, start)
    offers: list[list[tuple[float, int, int, int]]] = [[] for _ in texts]
    for k, (tags, chance) in read.items():
        offers[k] = [span for span in tagged_spans(tags[:len(texts[k])], chance)
                     if span[0] >= SURE and valid(span[1], texts[k][span[2]:span[3]])]
    added = []
    for known, offered in zip(taken, offers):
        used, new = [(a, b) for _, a, b in known], []
        for _, kind, start, end in sorted(offered, reverse=True):
            if all(end <= a or b <= start for a, b in used):
                used.append((start, end))
                new.append((kind, start, end))
        added.append(new)
    return added


def rewritten(kind: int, found: str, rng: random.Random) -> str:
    """The same datum as people also write it."""
    if kind == 0:
        return found.replace("@", rng.choice(["@", " @ ", "@ "]))
    if kind == 1:
        return found.replace(".", rng.choice([".", " . ", ". "]))
    if kind == 2:
        gap = rng.choice(["", ".", "  ", "/"])
        digits = re.sub(r"[^0-9]", "", found)
        return gap.join(digits[k:k + 4] for k in range(0, len(digits), 4))
    return rng.choice([found, found.replace("+", "00"), found.split(" ", 1)[-1],
                       re.sub(r"[() ]+", "/", found[1:])])


def labelled_windows(text: str, rng: random.Random) -> Iterator[tuple[list[int], list[int]]]:
    """Characters and tags around the spans of a text, and around other digits in it."""
    spans = pattern_spans(text)
    others = [(-1, m.start(), m.end()) for m in re.finditer(r"[0-9]+", text)
              if all(m.end() <= a or b <= m.start() for _, a, b in spans)]
    for kind, start, end in spans + others[:len(spans) + 1]:
        if end - start > WINDOW // 2 or any(a < end and start < b for _, a, b in spans if (a, b) != (start, end)):
            continue
        found = text[start:end]
        if kind >= 0 and rng.random() < 0.5:
            found = rewritten(kind, found, rng)
        left = rng.randrange(WINDOW - len(found)) if len(found) < WINDOW else 0
        before = text[max(0, start - left):start]
        if TELLING.search(before):
            before = before[[m.end() for m in TELLING.finditer(before)][-1]:]
        after = text[end:end + WINDOW]
        after = after[:m.start()] if (m := TELLING.search(after)) else after
        whole = (before + found + after)[:WINDOW]
        tags = np.zeros(WINDOW, np.int64)
        if kind >= 0:
            tags[len(before):len(before) + len(found)] = 2 * kind + 2
            tags[len(before)] = 2 * kind + 1
        yield padded(whole, 0).tolist(), tags.tolist()


def train_tagger(documents: DataFrame, sample: int = 3000) -> Tagger | None:
    """A tagger fitted on up to ``sample`` windows of the documents; None if they hold none."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [w for text in batch["text"].to_pylist() if text and TELLING.search(text)
                     for w in labelled_windows(text, random.Random(len(text)))]
            yield pa.RecordBatch.from_arrays([pa.array([w[k] for w in found], pa.list_(pa.int32()))
                                              for k in (0, 1)], ["ids", "tags"])

    # Stored first, so that the driver gets the sample and not every task's share of it.
    found = store(documents.select("text").mapInArrow(windows, "ids array<int>, tags array<int>")
                  .orderBy(F.xxhash64("ids"), "ids", "tags").limit(sample), "personal_data").collect()
    if not found:
        return None
    tagger = Tagger()
    tagger.train(np.array([r["ids"] for r in found]), np.array([r["tags"] for r in found]))
    return tagger


def all_spans(tagger: Tagger | None, texts: list[str]) -> tuple[list[list[Span]], list[list[Span]]]:
    """For each text, the spans of the patterns and those that the tagger adds."""
    found = [pattern_spans(text) for text in texts]
    return found, model_spans(tagger, texts, found) if tagger else [[] for _ in texts]


def find_personal_data(documents: DataFrame, sample: int = 3000) -> DataFrame:
    """(row, found, added) for every document: spans of the patterns, and of the tagger.

    Spans are structs of kind (a position in KINDS), start and end in code points, the end
    exclusive. ``row`` is a struct of the input columns. A null or empty text has no spans.
    """
    tagger = train_tagger(documents, sample)
    span = "array<struct<kind: int, start: int, end: int>>"

    @F.pandas_udf(f"found {span}, added {span}")
    def find(texts: pd.Series) -> pd.DataFrame:
        found, added = all_spans(tagger, [text or "" for text in texts])
        return pd.DataFrame({name: [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in column]
                             for name, column in (("found", found), ("added", added))})

    rows = documents.select(F.struct("*").alias("row"))
    return rows.withColumn("spans", find("row.text")).select("row", "spans.found", "spans.added")


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping ones share a part."""
    end = len(text) + 1
    for kind, start, stop in sorted(spans, key=lambda span: span[1:], reverse=True):
        if start < end:
            text, end = f"{text[:start]}[{KINDS[kind]}]{text[min(stop, end):]}", start
    return text


def mask_personal_data(documents: DataFrame, sample: int = 3000) -> DataFrame:
    """(row, text): each document's text with every span replaced by its kind in brackets.

    ``row`` is a struct of the input columns. A null text stays null.
    """
    tagger = train_tagger(documents, sample)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        known = [text or "" for text in texts]
        spans = all_spans(tagger, known)
        return pd.Series([text and masked(text, found + added) for text, found, added in zip(texts, *spans)], dtype=object)

    return documents.select(F.struct("*").alias("row")).select("row", mask("row.text").alias("text"))


def list_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: pattern counts by kind, their digest, all spans as text and their number."""
    apply_session_conf(spark)
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")

    def number(kind):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")

    counts = [number(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("row.doc_id", *counts, F.sha2(listed(F.col("found")), 256).alias("base_sha256"),
                        listed(F.concat("found", "added")).alias("spans"),
                        (F.size("found") + F.size("added")).cast("long").alias("n_spans"))
