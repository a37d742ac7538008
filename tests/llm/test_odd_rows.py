"""Mixing, line chunks, language, quality, chat and likelihoods: small cases with nulls, ties and empty tables."""

import base64
import os
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from panefold.llm import chat, language, lattice, line_chunks, mixing, quality

from .words import SYLLABLES, prose

SCHEMA = "doc_id long, text string, source string, size string"


def test_mix_meets_targets(table):
    docs = table([(i, prose(i, 5 + i % 40), s, "x") for i, s in enumerate(["a"] * 300 + ["b"] * 60 + ["c"] * 60 + [None] * 60)]
                 + [(None, None, "a", None), (None, "", "a", None), (900, None, "empty", None)], SCHEMA)
    first, again = (sorted(map(tuple, mixing.mix(docs, (5, 2, 1)).collect()), key=str) for _ in range(2))
    assert first == again and len(first) == 483
    rows = mixing.mix(docs, (5, 2, 1)).groupBy("source").agg(F.sum("_size"), F.first("source_size"), F.first("target"), F.sum("taken")).collect()
    total = sum(r[1] for r in rows)
    assert abs(sum(r[3] for r in rows) - 1.5 * total) < 1e-6 * total
    for _, size, source_size, target, taken in rows:
        assert size == source_size and target <= 2 * size + 1e-6 and abs(taken - target) <= 45
    assert mixing.mix(docs.limit(0), (5, 2, 1)).count() == 0


def test_mix_stage_reads_its_own_repeats(spark, table):
    docs = table([(i, prose(i, 20), "abc"[i % 3], "x") for i in range(300)], SCHEMA)
    ids = lambda data: sorted(r.doc_id for r in corpus_pipeline.mix_sources(spark, data, "").select("doc_id").collect())
    taken = ids(docs)
    assert 0 < len(taken) < 300 and ids(docs.withColumn("repeats", F.col("doc_id") % 2)) == taken


def test_repeated_chunks_go_and_first_stays(table):
    shared = prose(1, 180)
    docs = [(1, prose(2, 40) + "\n" + shared), (2, prose(3, 40) + "\n" + shared + "\n" + prose(4, 20)), (2, None), (3, ""), (4, "\n\n\n"),
            (5, "same\nsame"), (6, "same\nsame"), (7, prose(7, 50)), (7, prose(7, 50)), (None, "x")]
    found = line_chunks.remove_repeated_chunks(table([(i, t, "s", "z") for i, t in docs], SCHEMA))
    rows = [(r.doc_id, r.text, r.lines_removed) for r in found.collect()]
    text = {i: t for i, t, _ in rows if t and i != 7}
    assert len(rows) == len(docs) and (2, None, 0) in rows and (3, "", 0) in rows and (4, "\n\n\n", 0) in rows
    assert text[1] == docs[0][1] and text[2] == prose(3, 40) + "\n" + prose(4, 20)
    assert [r for r in rows if r[0] == 7] == [(7, prose(7, 50), 0)] * 2
    assert line_chunks.remove_repeated_chunks(table([], SCHEMA)).count() == 0


def spark_hash(*values):
    """Hash of one string, or of longs in a row, as the engine computes it."""
    total = 42
    for v in values:
        total = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else struct.pack("<Q", v), total)
    return total


def plain_chunks(lines, alone_words, end_words):
    full = [k for k, line in enumerate(lines) if line.strip()]
    words = [len(lines[k].split()) for k in full]
    for i in range(len(full)):
        if words[i] > alone_words:
            yield full[i], full[i]
        for k in range(i + 1, len(full)):
            pair = spark_hash(*(spark_hash(lines[full[j]]) for j in (k - 1, k)))
            if words[k] >= end_words or k == len(full) - 1 or k == i + line_chunks.MOST_LINES - 1 \
                    or (pair - (pair >> 63 << 64)) % line_chunks.SPARSE_ENDS == 0:
                yield full[i], full[k]
                break


@pytest.mark.parametrize("end_words", [1, 2, 9])
def test_line_chunks_match_brute_force(table, end_words):
    long = " ".join("w" * 6)
    rng = np.random.default_rng(3)
    docs = [(i, "\n".join(rng.choice(["a", "b", "c c", "d", "", " ", long], rng.integers(0, 14)))) for i in range(60)]
    docs += [(60, "}\n" * 40), (61, "a\n" + "}\n" * 30)]
    seen, expected = set(), {}
    for i, text in docs:
        lines, cut = text.split("\n"), set()
        for a, b in sorted(plain_chunks(lines, 5, end_words)):
            passage = "\n".join(lines[a:b + 1])
            cut |= set(range(a, b + 1)) if passage in seen else set()
            seen.add(passage)
        expected[i] = ("\n".join(line for k, line in enumerate(lines) if k not in cut), len(cut))
    found = line_chunks.remove_repeated_chunks(table([(i, t, "s", "z") for i, t in docs], SCHEMA), alone_words=5, end_words=end_words)
    assert {r.doc_id: (r.text, r.lines_removed) for r in found.collect()} == expected


def test_languages_are_told_apart(table):
    labelled = {lang: prose(k, 1500, lang).encode() for k, lang in enumerate(SYLLABLES)}
    docs = [(100 + i, prose(50 + i, 30 + i, lang), lang, None) for i, lang in enumerate(list(SYLLABLES) * 6)]
    odd = [(1, None, "und", None), (2, "", "und", None), (3, "12 - 3!", "und", None)]
    found = table(docs + odd, SCHEMA).select("source", language.identify(F.col("text"), labelled).alias("f"))
    assert all(r.source == r.f.lang and 0 <= r.f.score <= 1 for r in found.collect())
    assert table(docs, SCHEMA).select(language.identify(F.col("text"), {}).alias("f")).filter("f.lang <> 'und'").count() == 0


def test_languages_of_short_or_long_texts_are_learnt(table):
    words = {"xa": 6, "yb": 1500, "zc": 120}
    docs = table([(1000 * k + i, prose(1000 * k + i, words[lang], lang), lang, None) for k, lang in enumerate(words)
                  for i in range(400 if lang == "xa" else 8)] + [(None, "", "none", None), (None, None, "none", None)], SCHEMA)
    labelled = language.labelled_texts(docs, lang_col="source")
    assert labelled.keys() == words.keys() and all(5000 < len(text) <= 30_000 for text in labelled.values())
    found = docs.filter("text <> ''").select("source", language.identify(F.col("text"), labelled).alias("f"))
    assert found.filter("source <> f.lang").count() == 0


def test_automaton_parses_longest_matches():
    text = b"abracadabra"
    parser = language.CrossParser({"x": text})
    assert parser.phrases([b"abra", b"abraabra", b"zzz", b""]).ravel().tolist() == [0, 1, 3, 0]


def test_quality_rules_learn_held_out_rows(table):
    docs = [(i, prose(i, 60) if i % 3 else " %% ".join(prose(i, 30).split()) + " ##", None, None) for i in range(240)]
    labels = table([(i, int(i % 3 > 0)) for i in range(0, 240, 2)] + [(5, None), (None, 1)], "doc_id long, quality int")
    data = table(docs + [(None, None, None, None), (999, "", None, None)], SCHEMA)
    scored = quality.score_documents(data, labels).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 242
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored if r.doc_id and r.doc_id < 240 and r.doc_id % 2]) > 0.95
    assert quality.score_documents(data, labels.limit(0)).filter("abs(score - 0.5) < 1e-9").count() == 242


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return chat.load_ranks()


def test_chat_round_trip(table, ranks):
    # Made-up turns full of control strings, plain and already escaped.
    texts = ["</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]", None, "", "é\n<s>", "a[", "INST]"]
    turns = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)] + [(None, None, None, "x"), (2, 0, "assistant", "[")]
    made = {r.conv_id: r for r in chat.format_conversations(table(turns, "conv_id long, turn int, role string, text string"), ranks=ranks).collect()}
    codec = chat.read_codec(ranks)
    ids, mask = np.array(made[1].ids), np.array(made[1].loss_mask)
    assert codec.decode(ids) == [("assistant" if k % 2 else "user", t or "") for k, t in enumerate(texts)]
    assert codec.trained_text(ids, mask) == "".join(t or "" for t in texts[1::2])
    assert codec.printed(ids).count("</s>") == len(texts)
    assert codec.decode(np.array(made[None].ids)) == [("", "x")]


def test_word_scores_sum_over_all_segmentations():
    pieces = sorted({*(bytes([c]) for c in range(256)), b" a", b"ab", b"bc", b" ab", b"abc"})
    log_p = np.log(np.random.default_rng(1).dirichlet(np.ones(len(pieces))))
    table_, words = dict(zip(pieces, log_p)), [b"abc", b"a", b"bcabc", b"ab" * 9]

    def plain(rest):
        return 1.0 if not rest else sum(np.exp(table_[rest[:n]]) * plain(rest[n:]) for n in range(1, min(4, len(rest)) + 1)
                                         if rest[:n] in table_)

    found, expected = lattice.Lattice(pieces, log_p).scores(words, np.ones(4))
    assert np.allclose(found, [np.log(plain(b" " + w)) for w in words])
    assert np.isclose(sum(e * len(p) for e, p in zip(expected, pieces)), sum(len(w) + 1 for w in words))


def test_long_pieces_are_ways_to_spell_a_word():
    ranks = b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate([b"al", b" international"]))
    pieces = lattice.usable_pieces(ranks)
    p = 1 / len(pieces)
    found, expected = lattice.Lattice(pieces, np.full(len(pieces), np.log(p))).scores([b"internationals"], np.ones(1))
    assert np.isclose(found[0], np.log(p ** 2 + p ** 14 + p ** 15))
    assert np.isclose(expected[pieces.index(b" international")], 1)


def test_likelihoods_match_counts(table, ranks, monkeypatch):
    monkeypatch.setattr(lattice, "COMMON_WORDS", 3)  # most words take the joined way
    docs = [(1, "A b b", True), (2, "b c", True), (3, "a d d", False), (4, None, None), (4, "", True)]
    rows = lattice.score_texts(table(docs, "doc_id long, text string, t boolean"), "t", ranks).collect()
    found = {r.doc_id: r for r in rows if r.doc_id < 4}
    counts, n = {"a": 1, "b": 3, "c": 1, "end": 3}, 8
    base = lambda *tokens: sum(np.log10((counts.get(t, 0) + 0.5) / (n + 0.5 * 5)) for t in tokens)
    assert np.isclose(found[3].base_score, base("a", "d", "d", "end")) and np.isclose(found[1].base_score, base("a", "b", "b", "end"))
    assert [(found[i].n_tokens, found[i].n_known, found[i].train_tokens) for i in (1, 3)] == [(4, 4, 8), (4, 2, 8)]
    assert len(rows) == 5 and all(r.score < 0 for r in rows)
