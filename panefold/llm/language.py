"""Language identification by cross-parsing.

Labelled text of each language becomes a suffix automaton. A document is parsed against every one of them: each phrase
is the longest match that some labelled text of the language continues. The language that needs the fewest phrases for
the document's length wins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panefold.llm.common import stored

#: Documents are parsed in lanes of so many bytes, side by side; a lane adds a phrase at most.
LANE = 512
#: Letters keep their bytes, in lower case; digits and marks are one symbol and blanks another.
_SYMBOLS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalpha() else 32 if chr(c).isspace() else 46
                 for c in range(256))


def automaton(text: bytes) -> np.ndarray:
    """Suffix automaton of a text as a table of next states by state and byte; zero is no match, one the start."""
    steps, link, length, last = [{}, {}], [0, 0], [0, 0], 1
    for c in text:
        steps.append({}), link.append(1), length.append(length[last] + 1)
        new, at = len(steps) - 1, last
        while at and c not in steps[at]:
            steps[at][c] = new
            at = link[at]
        if at:
            old = steps[at][c]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                steps.append(dict(steps[old])), link.append(link[old]), length.append(length[at] + 1)
                copy = len(steps) - 1
                link[old] = link[new] = copy
                while at and steps[at].get(c) == old:
                    steps[at][c] = copy
                    at = link[at]
        last = new
    table = np.zeros((len(steps), 256), np.int32)
    for state, row in enumerate(steps):
        for c, to in row.items():
            table[state, c] = to
    return table


class CrossParser:
    """Automata of several languages over the bytes that their texts have in common use."""

    def __init__(self, texts: dict[str, bytes]):
        plain = {lang: text.translate(_SYMBOLS) for lang, text in sorted(texts.items())}
        used = sorted(set(b"".join(plain.values())))
        self.languages = list(plain)
        # Symbol 0 stands for bytes that no labelled text has, the last one for the padding at a lane's end.
        self.codes = np.zeros(256, np.uint8)
        self.codes[used] = np.arange(1, len(used) + 1)
        self.pad = len(used) + 1
        self.tables = []
        for text in plain.values():
            full = automaton(text)
            table = np.zeros((len(full), self.pad + 1), np.int32)
            table[:, 1:self.pad] = full[:, used]
            self.tables.append((table.ravel(), table.shape[1]))

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Number of phrases of each text (rows) in each language (columns)."""
        sizes = np.array([-(-len(t) // LANE) for t in texts], np.int64)
        lanes = np.full((int(sizes.sum()), LANE), self.pad, np.uint8)
        flat, at = lanes.ravel(), 0
        for text, n in zip(texts, sizes.tolist()):
            flat[at:at + len(text)] = self.codes[np.frombuffer(text.translate(_SYMBOLS), np.uint8)]
            at += n * LANE
        owner = np.repeat(np.arange(len(texts)), sizes)
        columns = np.ascontiguousarray(lanes.T)
        found = np.zeros((len(texts), len(self.languages)))
        for k, (table, width) in enumerate(self.tables):
            state, count = np.ones(len(lanes), np.int32), np.zeros(len(lanes), np.int32)
            for column in columns:
                nxt = table[state * width + column]
                failed = nxt == 0
                # A phrase ends; the next one starts with the symbol that did not fit.
                count += failed & (column != self.pad)
                state = np.where(failed, np.maximum(table[width + column], 1), nxt)
            found[:, k] = np.bincount(owner, count, len(texts))
        return found


def labelled_texts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", order_col: str = "doc_id",
                   most_docs: int = 1000, most_bytes: int = 30_000) -> dict[str, bytes]:
    """A bounded sample of labelled text for every language that has any: ``most_bytes`` of at most ``most_docs``
    documents, those with the smallest hashed ids. Documents of 200 to 4,000 characters come first; of longer ones, the
    first 4,000 are taken. Rows without text or label are left out."""
    rows = (docs.select(F.col(lang_col).alias("lang"), F.substring(text_col, 1, 4000).alias("text"), F.xxhash64(order_col).alias("h"),
                        (~F.length(text_col).between(200, 4000)).alias("odd_size"))
            .filter("lang is not null and length(text) > 0")
            .withColumn("slice", F.floor(F.log2(F.col("h") / 2.0 ** 64 + (0.5 + 2.0 ** -50))).cast("int")))
    # Slices double in width. Those that the sample needs follow from their sizes, so that few other texts move.
    before = Window.partitionBy("lang").orderBy("odd_size", "slice").rowsBetween(Window.unboundedPreceding, -1)
    needed = stored(rows.groupBy("lang", "odd_size", "slice").agg(F.sum(F.octet_length("text") + 1).alias("bytes"))
                    .withColumn("before", F.coalesce(F.sum("bytes").over(before), F.lit(0)))
                    .filter(F.col("before") < most_bytes).select("lang", "odd_size", "slice"), "sample_slices")
    first = Window.partitionBy("lang").orderBy("odd_size", "h", "text")
    sample = (rows.join(needed, ["lang", "odd_size", "slice"], "left_semi")
              .withColumn("place", F.row_number().over(first)).filter(F.col("place") <= most_docs))
    texts: dict[str, bytes] = {}
    for lang, text in sample.orderBy("lang", "place").select("lang", "text").collect():
        texts[lang] = (texts.get(lang, b"") + b"\n" + text.encode())[:most_bytes]
    return texts


def identify(text: Column, labelled: dict[str, bytes], unknown: str = "und") -> Column:
    """Struct column ``(lang string, score double)`` for whole texts.

    The score, from 0 to 1, weighs the winner's phrases against those of the others. Null texts and texts without a
    letter are ``unknown`` with score 0, as is everything if there is no labelled text; ties go to the first
    language in alphabetical order.
    """
    if not labelled:
        return F.struct(F.lit(unknown).alias("lang"), F.lit(0.0).alias("score"))
    made: list[CrossParser] = []

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(CrossParser(labelled))
        parser, langs, scores, at = made[0], [], [], 0
        raws = texts.tolist()
        while at < len(raws):
            to, size = at, 0
            while to < len(raws) and (to == at or size < 4_000_000):
                size += len(raws[to])
                to += 1
            found = parser.phrases(raws[at:to]) + 1
            odds = (found.min(1, keepdims=True) / found) ** 8
            langs += [parser.languages[k] for k in found.argmin(1)]
            scores += (1 / odds.sum(1)).tolist()
            at = to
        return pd.DataFrame({"lang": langs, "score": scores})

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    parsed = of(F.coalesce(text, F.lit("")).cast("binary"))
    return F.struct(F.when(has_letter, parsed["lang"]).otherwise(unknown).alias("lang"),
                    F.when(has_letter, parsed["score"]).otherwise(0.0).alias("score"))
