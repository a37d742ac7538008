"""Document log-probabilities from a subword lattice.

The pieces of an existing vocabulary get probabilities from the corpus, and every training word is a piece of its own
too. A word's probability is the sum over all its segmentations into pieces, computed by a forward recursion in log
space; no piece crosses a word boundary, so the log-probability of a text is the sum over its words and the end of the
text. The recursion therefore runs once per distinct word, not once per document.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panefold.llm.common import fresh_name, stored
from panefold.session import reuse

#: The most frequent words, whose scores travel with the scoring tasks; all others are joined.
COMMON_WORDS = 100_000
#: Words held by a counting task before it passes them on.
HELD_WORDS = 500_000
#: Bytes of a longer word that are looked up at once; its memory is then a few numbers a byte.
SECTION = 20_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOG10 = np.log(10)


def usable_pieces(ranks: bytes) -> list[bytes]:
    """Pieces of a rank file that lie within one word, with the blank before it or without; all single bytes."""
    pieces = [base64.b64decode(line.split()[0]) for line in ranks.splitlines()]
    inner = [p for p in pieces if len(p.split()) == 1 and p.strip() == p.lstrip(b" ") and p.count(b" ") <= 1
             and p == p.lower()]
    return sorted({*inner, *(bytes([c]) for c in range(256))})


class Lattice:
    """All segmentations of words into weighted pieces, for many words at once."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray):
        self.log_p = np.append(log_p, -np.inf)
        self.lengths = sorted(set(map(len, pieces)))
        hashes = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            h = 0
            for c in piece:
                h = (h * int(_BASE) + c + 1) & 0xFFFFFFFFFFFFFFFF
            hashes[i] = h
        self.tables, rest, bits = [], np.arange(len(pieces)), 21
        while len(rest):
            # Pieces that find their slot taken go to the next, smaller table.
            slots, keys, ids = self._slot(hashes[rest], bits), np.zeros(1 << bits, np.uint64), np.full(1 << bits, len(pieces), np.int32)
            _, first = np.unique(slots, return_index=True)
            keys[slots[first]], ids[slots[first]] = hashes[rest[first]], rest[first]
            self.tables.append((bits, keys, ids))
            rest, bits = np.delete(rest, first), max(12, bits - 4)

    @staticmethod
    def _slot(hashes: np.ndarray, bits: int) -> np.ndarray:
        return ((hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9 + 2 * bits) >> np.uint64(64 - bits)).astype(np.int64)

    def _pieces_at(self, words: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the piece that starts at each byte of each word (bytes in rows, words in columns), and
        whether any word has one at that byte."""
        found, h, none = [], np.zeros(words.shape, np.uint64), len(self.log_p) - 1
        for n in range(1, min(self.lengths[-1], len(words)) + 1):
            h = h[:len(words) - n + 1] * _BASE + words[n - 1:] + np.uint64(1)
            if n in self.lengths:
                ids = np.full(h.shape, none, np.int32)
                for bits, keys, table in self.tables:
                    slot = self._slot(h, bits)
                    ids = np.where(keys[slot] == h, table[slot], ids)
                found.append((n, ids, (ids != none).any(1)))
        return found

    def scores(self, words: list[bytes], counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Natural log-probability of each word; with ``counts``, also how often each piece is expected in them."""
        out, expected = np.empty(len(words)), np.zeros(len(self.log_p))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        for i in np.flatnonzero(lengths > SECTION):
            out[i] = self._long_score(words[i], None if counts is None else counts[i], expected)
        for size in np.unique(lengths[lengths <= SECTION]):
            rows = order[np.searchsorted(lengths[order], size):np.searchsorted(lengths[order], size, "right")]
            step = max(1, 4_800_000 // (int(size + 1) * max(12, len(self.lengths))))
            for at in range(0, len(rows), step):
                part = rows[at:at + step]
                text = np.frombuffer(b"".join(b" " + words[i] for i in part), np.uint8).reshape(len(part), -1).T.astype(np.uint64)
                n, steps = len(text), [(k, ids, self.log_p[ids], some) for k, ids, some in self._pieces_at(text) if some.any()]
                ahead = np.full((n + 1, len(part)), -np.inf)
                ahead[0] = 0
                for end in range(1, n + 1):
                    ways = np.array([ahead[end - k] + w[end - k] for k, _, w, some in steps if k <= end and some[end - k]])
                    top = ways.max(0)
                    ahead[end] = top + np.log(np.exp(ways - top).sum(0))
                out[part] = ahead[n]
                if counts is not None:
                    back = np.full((n + 1, len(part)), -np.inf)
                    back[n] = 0
                    for start in range(n - 1, -1, -1):
                        ways = np.array([back[start + k] + w[start] for k, _, w, some in steps if k <= n - start and some[start]])
                        top = ways.max(0)
                        back[start] = top + np.log(np.exp(ways - top).sum(0))
                    for k, ids, w, _ in steps:
                        share = np.exp(ahead[:n - k + 1] + w + back[k:] - ahead[n]) * counts[part]
                        expected += np.bincount(ids.ravel(), share.ravel(), len(expected))
        return out, expected[:-1]


    def _starts(self, text: bytes) -> list[list[tuple[int, float, int]]]:
        """The pieces that start at each byte: length, log-probability and number."""
        found = [[] for _ in text]
        for n, ids, some in self._pieces_at(np.frombuffer(text, np.uint8).astype(np.uint64)[:, None]):
            for at in np.flatnonzero(some):
                piece = int(ids[at, 0])
                found[at].append((n, float(self.log_p[piece]), piece))
        return found

    def _long_score(self, word: bytes, count: float | None, expected: np.ndarray) -> float:
        """The same recursions for one long word, section by section; adds to ``expected`` if there is a ``count``."""
        text, reach = b" " + word, self.lengths[-1]
        ahead = array("d", [-math.inf]) * (len(text) + reach)  # quicker one by one than numpy's arrays
        ahead[0] = 0
        sections = range(0, len(text), SECTION)
        for at in sections:
            for start, pieces in enumerate(self._starts(text[at:at + SECTION + reach])[:SECTION], at):
                for n, log_p, _ in pieces:
                    ahead[start + n] = _log_sum(ahead[start + n], ahead[start] + log_p)
        whole = ahead[len(text)]
        if count is not None:
            back = array("d", [-math.inf]) * (len(text) + reach)
            back[len(text)] = 0
            for at in reversed(sections):
                pieces = self._starts(text[at:at + SECTION + reach])[:SECTION]
                for start in range(at + len(pieces) - 1, at - 1, -1):
                    for n, log_p, piece in pieces[start - at]:
                        way = back[start + n] + log_p
                        back[start] = _log_sum(back[start], way)
                        expected[piece] += math.exp(ahead[start] + way - whole) * count
        return whole


def _log_sum(a: float, b: float) -> float:
    """Logarithm of the sum of two numbers given by their logarithms."""
    if a < b:
        a, b = b, a
    return a + math.log1p(math.exp(b - a)) if b > -math.inf else a


def common_words(scored: DataFrame, most: int) -> DataFrame:
    """Words that occur more often than all others, ``most`` at most; only how many words have about which count is
    gathered to find where they begin."""
    size = F.floor(F.log2("total") * 8)
    sizes = scored.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()  # some hundred rows at most
    kept, least = 0, None
    for row in sizes:
        kept += row["count"]
        if kept > most:
            break
        least = row["size"]
    return scored.filter(F.lit(False) if least is None else size >= least)


def count_words(docs: DataFrame, text_col: str, trained_col: str) -> DataFrame:
    """Every distinct word with its count in the training texts and in all: ``(word, trained, total)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {True: Counter(), False: Counter()}

        def out():
            for trained, words in held.items():
                yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in words], pa.string()), pa.array(
                    list(words.values()) if trained else [0] * len(words), pa.int64()), pa.array(list(words.values()), pa.int64())],
                    ["word", "trained", "total"])
                words.clear()

        for batch in batches:
            for text, trained in zip(batch[0], batch[1].to_pylist()):
                held[trained].update((text.as_py() or b"").lower().split())
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from out()
        yield from out()

    rows = docs.select(F.col(text_col).cast("binary"), trained_col)
    return (rows.mapInArrow(count, "word string, trained long, total long").groupBy("word")
            .agg(F.sum("trained").alias("trained"), F.sum("total").alias("total")))


def fit_pieces(words: DataFrame, ranks: bytes, rounds: int = 3) -> tuple[list[bytes], np.ndarray]:
    """Piece log-probabilities by expectation maximisation over all distinct training words.

    Pieces are there for words that training lacks, which resemble its distinct words more than its frequent ones. The
    first round starts from the order of the vocabulary. A round sends one number per piece to the driver.
    """
    pieces = usable_pieces(ranks)
    rank = {base64.b64decode(line.split()[0]): i for i, line in enumerate(ranks.splitlines())}
    weight = np.array([1 / (rank.get(p, len(rank)) + 100) for p in pieces])
    log_p = np.log(weight / weight.sum())
    context = words.sparkSession.sparkContext
    for _ in range(rounds):
        sent = context.broadcast((pieces, log_p))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(*sent.value), np.zeros(len(sent.value[0]))
            for batch in batches:
                total += lattice.scores(batch[0].to_pylist(), np.ones(len(batch)))[1]
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["piece", "expected"])

        found = (words.filter("trained > 0").select(F.col("word").cast("binary"))
                 .mapInArrow(expect, "piece int, expected double").groupBy("piece").agg(F.sum("expected")).collect())
        expected = np.full(len(pieces), 0.01)
        for piece, n in found:
            expected[piece] += n
        log_p = np.log(expected / expected.sum())
    return pieces, log_p


def score_texts(docs: DataFrame, trained: str, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                smoothing: float = 0.5) -> DataFrame:
    """Log10 probability of every whole text, learnt from the rows whose boolean column ``trained`` is true.

    Tokens are words between ASCII blanks, in ASCII lower case, and one end per text. Returns one row per input row:
    ``id_col``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (of a word
    unigram model with additive ``smoothing``) and ``score`` (of the lattice). Null texts are empty and consist of the
    end; a null in ``trained`` is false; without training rows all tokens are unknown. An empty table stays empty.
    """
    flag = fresh_name(docs, "in_training")
    docs = docs.withColumn(flag, F.coalesce(F.col(trained), F.lit(False)))
    words = stored(count_words(docs, text_col, flag), "words")
    ends = docs.filter(flag).count()
    tokens, distinct, once = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0),
                                       F.count_if(F.col("trained") == 1)).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    context = docs.sparkSession.sparkContext
    sent = context.broadcast(fit_pieces(words, ranks))
    # Tokens seen once tell how often the next one is new, and so spelt from smaller pieces.
    new = (once + 1) / (tokens + 2)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*sent.value)
        for batch in batches:
            spelt = lattice.scores(batch[0].cast(pa.binary()).to_pylist())[0] + np.log(new)
            with np.errstate(divide="ignore"):  # a word without training count has no piece of its own
                whole = np.log((1 - new) * batch[1].to_numpy() / max(1, tokens))
            found = np.logaddexp(whole, spelt) / _LOG10
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], ["word", "trained", "total", "score"])

    base = F.log10((F.col("trained") + smoothing) / (tokens + smoothing * (distinct + 1)))
    scored = stored(words.mapInArrow(weigh, "word string, trained long, total long, score double")
                    .select("word", "total", (F.col("trained") > 0).cast("int").alias("known"), base.alias("base"), "score"), "scores")
    common = common_words(scored, COMMON_WORDS).select("word", "known", "base", "score").toPandas()
    sent_common = context.broadcast(common)
    end_base = float(np.log10((ends + smoothing) / (tokens + smoothing * (distinct + 1))))
    end = float(np.log10((1 - new) * (ends + smoothing) / (tokens + smoothing)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent_common.value
        place = {w.encode(): i for i, w in enumerate(table["word"])}
        values = np.vstack([table[["known", "base", "score"]].to_numpy(float).reshape(-1, 3), np.zeros(3)])
        for batch in batches:
            sums, rare, n_tokens = [], [], []
            for text in batch[2]:
                words = (text.as_py() or b"").lower().split()
                found = np.fromiter((place.get(w, -1) for w in words), np.int64, len(words))
                sums.append(values[found].sum(0))
                rare.append([words[i].decode() for i in np.flatnonzero(found < 0)])
                n_tokens.append(len(words) + 1)
            known, base, score = np.array(sums).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(n_tokens, pa.int64()), pa.array(known), pa.array(base),
                                              pa.array(score), pa.array(rare, pa.list_(pa.string()))],
                                             ["row", "id", "n_tokens", "known", "base", "score", "rare"])

    kind = docs.schema[id_col].dataType.simpleString()
    parts = stored(docs.select(F.monotonically_increasing_id(), F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(
        add_up, f"row long, id {kind}, n_tokens long, known double, base double, score double, rare array<string>"), "parts")
    rare = (parts.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("n"))
            .join(scored, "word").groupBy("row").agg(*[F.sum(F.col("n") * F.col(c)).alias(f"r_{c}") for c in ("known", "base", "score")]))
    total = lambda c: F.col(c) + F.coalesce(f"r_{c}", F.lit(0.0))
    return parts.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (total("known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (total("base") + end_base).alias("base_score"),
        (total("score") + end).alias("score"))
