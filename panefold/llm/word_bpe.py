"""Byte-pair encoding of whole texts and back, for vocabularies whose words end in a suffix.

A text is normalized and split at white space, and distinct pieces into words; each distinct word of a part of the batch
is merged once. The symbols of all those words lie in one flat array. In a round, every word merges all places of its
lowest-ranked pair; ranks are found by binary search over the sorted keys of all pairs. Words leave the array once
nothing in them can merge.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections import defaultdict
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from panefold.llm.chat import load_ranks

NEVER = np.iinfo(np.int32).max
#: Words of more bytes are merged one at a time, so that their rounds don't pass over every symbol.
LONG_WORD = 2048
#: Characters that are split at once; longer texts are a part of their own.
PART = 12_000_000
#: All others are white space, letters, digits or none of these in every Unicode version and library.
UNSETTLED = re.compile(r"[^\x00-\x1b\x20-\u0557]")


class WordBpe:
    """Encoder and decoder for the content of a tokenizer file."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model, self.library = spec["model"], Tokenizer.from_str(content.decode())
        ids = model["vocab"]
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.added = added
        self.find_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words, self.split = regex.compile(f"{pattern}|\n"), Split(Regex(pattern), "removed", invert=True)
        self.tokens = np.full(max([*ids.values(), *added.values()]) + 1, "", object)
        for token, i in [*ids.items(), *added.items()]:
            self.tokens[i] = token
        # Bytes are written as printable characters in the vocabulary.
        end = model["end_of_word_suffix"]
        signs = [_printed(byte) for byte in range(256)]
        self.inner = np.array([ids.get(sign, -1) for sign in signs], np.int32)
        self.last = np.array([ids.get(sign + end, -1) for sign in signs], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([ids[pair[side]] for pair in pairs], np.int64) for side in (0, 1))
        keys = left << 32 | right
        self.ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys, self.merged = keys[self.ranks], np.array([ids[a + b] for a, b in pairs], np.int32)
        made_until = {}
        for rank, (a, b) in enumerate(pairs):
            made_until[a + b] = rank
        if any(made_until.get(token, -1) >= rank for rank, pair in enumerate(pairs) for token in pair):
            raise ValueError("the vocabulary merges a token before the pair that makes it")

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, NEVER where they don't merge."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NEVER)

    def pieces_of(self, text: str) -> list[str | int | tuple[str, ...]]:
        """A text in pieces: strings without white space, ids of added tokens that it spells out, or single words."""
        if not any(token in text for token in self.added):
            return self._plain_pieces(text)
        found: list[str | int | tuple[str, ...]] = []
        for k, part in enumerate(self.find_added.split(text)):
            found += [self.added[part]] if k % 2 else self._plain_pieces(part)
        return found

    def _plain_pieces(self, text: str) -> list[str] | list[tuple[str, ...]]:
        if UNSETTLED.search(text):  # as the vocabulary's own rules class these characters
            return [(word,) for word, _ in self.split.pre_tokenize_str(self.library.normalizer.normalize_str(text))]
        # Lower case character by character: a final sigma is no exception.
        return unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower().split()

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and where each word starts in it (its length last)."""
        if not words:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        raw = np.frombuffer(("\n".join(words) + "\n").encode(), np.uint8)  # no word holds a line end
        stops = np.flatnonzero(raw == 10)
        sizes = np.diff(stops, prepend=-1) - 1
        word, raw = np.repeat(np.arange(len(words)), sizes), raw[raw != 10]
        ends = np.cumsum(sizes)
        symbol = self.inner[raw]
        symbol[ends - 1] = self.last[raw[ends - 1]]
        whole_words, whole_symbols = [], []
        for k in np.flatnonzero(sizes > LONG_WORD):
            ids = self._merge_long(symbol[ends[k] - sizes[k]:ends[k]])
            whole_words.append(np.full(len(ids), k))
            whole_symbols.append(ids)
        short = sizes[word] <= LONG_WORD
        word, symbol = word[short], symbol[short]
        rank, stale = np.full(len(word), NEVER, np.int32), np.arange(len(word))
        while len(word):
            rank[stale] = NEVER
            stale = stale[stale + 1 < len(word)]
            stale = stale[word[stale] == word[stale + 1]]
            rank[stale] = self.rank(symbol[stale], symbol[stale + 1])
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            done = best == NEVER
            whole_words.append(word[done])
            whole_symbols.append(symbol[done])
            at = _every_second(np.flatnonzero((rank == best) & ~done))
            symbol[at] = self.merged[rank[at]]
            changed = np.zeros(len(word), bool)
            changed[at] = changed[np.maximum(at - 1, 0)] = True
            done[at + 1] = True
            word, symbol, rank, stale = word[~done], symbol[~done], rank[~done], np.flatnonzero(changed[~done])
        word, symbol = np.concatenate([*whole_words, word]), np.concatenate([*whole_symbols, symbol])
        counts = np.bincount(word, minlength=len(words))
        return symbol[np.argsort(word, kind="stable")], np.concatenate(([0], np.cumsum(counts)))

    def _merge_long(self, symbol: np.ndarray) -> np.ndarray:
        """The same merges in one word, rank by rank; only neighbours of a merge are looked at again."""
        n = len(symbol)
        symbol, after, before = symbol.copy(), np.arange(1, n + 1), np.arange(-1, n - 1)
        rank = np.append(self.rank(symbol[:-1], symbol[1:]), NEVER).astype(np.int32)
        waiting: dict[int, list[np.ndarray]] = {}
        order: list[int] = []

        def wait(places: np.ndarray) -> None:
            places = places[rank[places] != NEVER]
            places = places[np.argsort(rank[places], kind="stable")]
            for part in np.split(places, np.flatnonzero(np.diff(rank[places])) + 1) if len(places) else []:
                r = int(rank[part[0]])
                if r not in waiting:
                    waiting[r] = []
                    heapq.heappush(order, r)
                waiting[r].append(part)

        wait(np.arange(n))
        while order:
            r = heapq.heappop(order)
            at = np.unique(np.concatenate(waiting.pop(r)))
            at = at[rank[at] == r]
            # Of pairs that share a symbol, the first, third and so on merge.
            chained = np.append(False, after[at[:-1]] == at[1:]) if len(at) else np.zeros(0, bool)
            start = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
            at = at[(np.arange(len(at)) - start) % 2 == 0]
            gone = after[at]
            symbol[at], rank[gone] = self.merged[r], NEVER
            symbol[gone] = -1
            after[at] = after[gone]
            inside = after[at] < n
            before[after[at][inside]] = at[inside]
            rank[at] = NEVER
            rank[at[inside]] = self.rank(symbol[at[inside]], symbol[after[at[inside]]])
            ahead = before[at]
            ahead = ahead[ahead >= 0]
            rank[ahead] = self.rank(symbol[ahead], symbol[after[ahead]])
            wait(np.unique(np.concatenate((at, ahead))))
        return symbol[symbol >= 0]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text starts in it (its length last)."""
        pieces, words = _numbering(), _numbering()
        of_text = [list(map(pieces.__getitem__, self.pieces_of(text or ""))) for text in texts]
        # All pieces are split into words at once, with a line end after each.
        line_end, lines = words["\n"], "".join(f"{piece}\n" if isinstance(piece, str) else "\n" for piece in pieces)
        code = np.array(list(map(words.__getitem__, self.words.findall(lines))), np.int64)
        ends = np.flatnonzero(code == line_end)
        counts, starts = np.diff(ends, prepend=-1) - 1, ends - np.arange(len(ends))
        whole = {k: words[piece] for k, piece in enumerate(pieces) if not isinstance(piece, str)}
        counts[list(whole)] = 1
        code = np.insert(code[code != line_end], starts[list(whole)], list(whole.values()))
        ids, starts = self.merge([word[0] if isinstance(word, tuple) else "x" if word == "\n" or isinstance(word, int) else word
                                  for word in words])
        for word, k in words.items():
            if isinstance(word, int):
                ids[starts[k]] = word
        ids, starts = _joined(ids, starts, code, counts)
        counts = np.fromiter(map(len, of_text), np.int64, len(of_text))
        return _joined(ids, starts, np.fromiter(chain.from_iterable(of_text), np.int64, int(counts.sum())), counts)


def _numbering() -> defaultdict:
    """Numbers keys in the order in which they are first looked up."""
    return defaultdict(count().__next__)


def _joined(ids: np.ndarray, starts: np.ndarray, code: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each of ``code`` in order, and where each group of ``counts`` of them starts."""
    sizes = (starts[1:] - starts[:-1])[code]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    places = np.repeat(starts[code] - ends[:-1], sizes) + np.arange(ends[-1])
    return ids[places], ends[np.concatenate(([0], np.cumsum(counts)))]


def _every_second(places: np.ndarray) -> np.ndarray:
    """Of each run of successive places, the first, third and so on."""
    start = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) == 1, 0, np.arange(len(places))))
    return places[(np.arange(len(places)) - start) % 2 == 0]


def _printed(byte: int) -> str:
    """The character that stands for a byte: printable Latin-1 ones for themselves, the others from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return chr(byte) if byte in own else chr(256 + [b for b in range(256) if b not in own].index(byte))


@lru_cache(maxsize=2)
def _codec(content: bytes) -> WordBpe:
    return WordBpe(content)


def _parts(texts: list[str | None]) -> list[list[str | None]]:
    parts, size = [[]], 0
    for text in texts:
        if parts[-1] and size + len(text or "") > PART:
            parts.append([])
            size = 0
        parts[-1].append(text)
        size += len(text or "")
    return parts


class BpeColumns:
    """Column functions over a tokenizer file's vocabulary, sent once to every executor.

    ``content`` is the file's content, by default that of word_bpe_49k.json in the folder that TOKENIZER_DIR names. A
    null or empty text has no tokens; texts are encoded whole, whatever their length. Tokens that a text spells out,
    such as ``<|endoftext|>``, become their ids. Rows are independent, so repeated rows and empty tables need no care.
    """

    def __init__(self, spark, content: bytes | None = None):
        sent = spark.sparkContext.broadcast(content or load_ranks("word_bpe_49k.json"))

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            made = [_codec(sent.value).encode(part) for part in _parts(texts.to_pylist())]
            sizes = np.concatenate([np.diff(starts) for _, starts in made])
            starts = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate([ids for ids, _ in made]).astype(np.int32)))

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            tokens = pa.array(_codec(sent.value).tokens, pa.string())
            words = pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values))
            return pc.if_else(ids.is_null(), None, pc.binary_join(words, " "))

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids of a text (array<int>)."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The tokens of ``ids`` joined by blanks, word ends included; null for null."""
        return self._decode(ids)
