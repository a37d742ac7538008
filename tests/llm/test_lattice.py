import math
import os
import re
import tracemalloc

import numpy as np
import pytest

from panefold.llm import lattice

PIECES = [bytes([c]) for c in range(256)] + [b"ab", b"abc", b" a", b"bca", b"\xc3\xa9t"]


def model():
    weight = 1 + np.arange(len(PIECES)) % 7
    return lattice.Lattice(PIECES, np.log(weight / weight.sum()))


def test_long_words_score_as_short_ones(monkeypatch):
    words = [b"abcabcab" * 9, "été".encode() * 20, b"a", b"", b"xyz" * 30]
    want = model().scores(words, np.array([1.0, 2, 3, 1, 5]))
    monkeypatch.setattr(lattice, "SECTION", 7)
    found = model().scores(words, np.array([1.0, 2, 3, 1, 5]))
    assert np.allclose(found[0], want[0]) and np.allclose(found[1], want[1])


def test_memory_of_a_long_word_stays_small():
    tracemalloc.start()
    score = model().scores([b"abcde" * 200_000])[0][0]
    assert math.isfinite(score) and tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()


@pytest.mark.parametrize("common", [3, 100_000])
def test_scores_equal_a_plain_calculation(table, monkeypatch, common):
    """Each token is either a training word, or spelt: all ways to write it in pieces, found one by one."""
    monkeypatch.setattr(lattice, "COMMON_WORDS", common)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    docs = [(0, "one two  two\tthree", True), (1, "two ONE four", True), (2, "five two", False), (3, None, True), (4, "", False)]
    data = table([(i, text, trained, "x") for i, text, trained in docs], "doc_id long, text string, t boolean, word string")
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    known = [w for _, text, t in docs if t for w in split(text)]
    n_tokens, n_once = len(known) + 3, sum(known.count(w) == 1 for w in known)
    new = (n_once + 1) / (n_tokens + 2)
    words = table([(w, known.count(w), 1) for w in set(known)], "word string, trained long, total long")
    pieces, log_p = lattice.fit_pieces(words, ranks)
    p = dict(zip(pieces, np.exp(log_p)))

    def spelt(text):
        return 1.0 if not text else sum(p[text[:k]] * spelt(text[k:]) for k in range(1, len(text) + 1) if text[:k] in p)

    for row in lattice.score_texts(data, "t", ranks).collect():
        chances = [(1 - new) * known.count(w) / n_tokens + new * spelt(b" " + w.encode()) for w in split(docs[row.doc_id][1])]
        want = sum(map(math.log10, chances)) + math.log10((1 - new) * 3.5 / (n_tokens + 0.5))
        assert math.isclose(row.score, want, rel_tol=1e-6) and row.n_tokens == len(chances) + 1


def test_no_documents(table):
    ranks = b"YQ== 0\n"
    assert lattice.score_texts(table([], "doc_id long, text string, t boolean"), "t", ranks).count() == 0
