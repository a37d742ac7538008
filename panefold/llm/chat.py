"""Chat formatting at the level of tokens.

Roles and texts are encoded separately as ordinary text, and reserved ids are spliced in between, so that nothing a
text says can become a control token. Control strings inside texts are escaped all the same, which keeps the printed
form unambiguous. The loss mask is a prefix sum over the places where the trained text starts and ends.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Control strings in the order of their reserved ids, which follow the vocabulary's.
CONTROL = ("<s>", "[INST]", "[/INST]", "</s>")
START, BODY, BODY_END, END = range(4)
#: How the tokenizer's rank files are split into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")


def escape(text: str) -> str:
    """Break control strings with a backslash after their first character; escaped ones get one more."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


class TurnCodec:
    """Turns to token ids and back. A turn is ``<s> role [INST] text [/INST] </s>``."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.first_control = max(table.values(), default=-1) + 1
        self.text = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})

    def encode(self, turns: Iterable[tuple[str, str]], trained_roles: set[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all turns, and the mask of the tokens that carry text of the trained roles."""
        parts, edges, at = [], [], 0
        for role, text in turns:
            head, body = self.text.encode_ordinary(escape(role)), self.text.encode_ordinary(escape(text))
            parts += [[self.first_control + START], head, [self.first_control + BODY], body,
                      [self.first_control + BODY_END, self.first_control + END]]
            if role in trained_roles:
                edges += [(at + len(head) + 2, 1), (at + len(head) + 2 + len(body), -1)]
            at += len(head) + len(body) + 4
        steps = np.zeros(at + 1, np.int32)
        for place, step in edges:
            steps[place] += step
        return np.fromiter((i for part in parts for i in part), np.int32, at), np.cumsum(steps)[:-1] > 0

    def _decoded(self, ids: np.ndarray) -> str:
        return self.text.decode_bytes(ids.tolist()).decode("utf-8")

    def decode(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """The turns that ``encode`` was given."""
        places = np.flatnonzero(ids >= self.first_control)
        return [(unescape(self._decoded(ids[a + 1:b])), unescape(self._decoded(ids[b + 1:c])))
                for a, b, c in zip(places[::4], places[1::4], places[2::4])]

    def trained_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """All text under the mask, run by run."""
        edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
        return "".join(unescape(self._decoded(ids[a:b])) for a, b in zip(edges[::2], edges[1::2]))

    def printed(self, ids: np.ndarray) -> str:
        """The formatted conversation as text, control tokens as their strings."""
        places, out, at = np.flatnonzero(ids >= self.first_control).tolist(), [], 0
        for place in places:
            out += [self._decoded(ids[at:place]), CONTROL[ids[place] - self.first_control]]
            at = place + 1
        return "".join(out) + self._decoded(ids[at:])


@lru_cache(maxsize=2)
def read_codec(ranks: bytes) -> TurnCodec:
    """The codec of a rank file's content, built once per process."""
    return TurnCodec(ranks)


@cache
def load_ranks(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """A vocabulary's rank file, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained_roles: tuple[str, ...] = ("assistant",),
                         ranks: bytes | None = None) -> DataFrame:
    """One row per conversation: ``conv_col``, ``ids`` (array<int>) and ``loss_mask`` (array<boolean>, as long).

    Turns are ordered by number; equal numbers by role, then text, null first. A null role or text is empty; repeated
    rows are repeated turns; a null conversation id is a conversation; an empty table gives an empty result. Ids and
    texts are read back with ``TurnCodec``. ``ranks`` is the content of a rank file; the driver reads it, and the
    executors get it with the tasks.
    """
    sent = turns.sparkSession.sparkContext.broadcast(ranks or load_ranks())
    trained = set(trained_roles)

    @F.pandas_udf("ids array<int>, loss_mask array<boolean>")
    def encoded(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        made = [read_codec(sent.value).encode(zip(r, t), trained) for r, t in zip(roles, texts)]
        return pd.DataFrame({"ids": [ids for ids, _ in made], "loss_mask": [mask for _, mask in made]})

    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    rows = turns.groupBy(F.col(conv_col)).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    filled = lambda name: F.transform("turns", lambda t: F.coalesce(t[name], F.lit("")))
    return rows.select(conv_col, encoded(filled("role"), filled("text")).alias("out")).select(conv_col, "out.*")
