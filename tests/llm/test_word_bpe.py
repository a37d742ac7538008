import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from panefold.llm import queries, word_bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def texts() -> list[str]:
    """Made-up texts: many scripts, control characters, spelt-out tokens, and words without an end."""
    rng = random.Random(4)
    ranges = [range(0x20, 0x7F), range(0x20, 0x600), range(0x20, 0xD800), range(0x1F300, 0x1F600)]
    mixed = ["".join(chr(rng.choice(rng.choice(ranges))) for _ in range(rng.randint(1, 300))) for _ in range(200)]
    return mixed + ["", "  \n", "a<|endoftext|>b <|startoftext|>", "İstanbul ΑΣ ΣΑ", "été", "x\x1cb\x85\xa0z",
                    "\0", "aaaa" * 2000, "!?" * 3000, "".join(rng.choices("abcdeinth", k=60_000)), "the cat " * 40_000]


def test_ids_and_text_equal_the_library(table, spark, library):
    rows = [(i, text) for i, text in enumerate(texts())]
    bpe = word_bpe.BpeColumns(spark)
    found = table(rows + [(-1, None)], "id long, text string").select("id", bpe.encode("text").alias("ids"))
    found = {r.id: (r.ids, r.decoded) for r in found.select("id", "ids", bpe.decode("ids").alias("decoded")).collect()}
    for i, text in [*rows, (-1, "")]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert found[i] == (ids, library.decode(ids, skip_special_tokens=False)), text[:80]


def test_long_words_merge_as_short_ones(library, monkeypatch):
    monkeypatch.setattr(word_bpe, "LONG_WORD", 3)
    codec = word_bpe.WordBpe(library.to_str().encode())
    ids, starts = codec.encode(texts()[:100])
    for text, a, b in zip(texts(), starts, starts[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids


def test_document_digests(spark, table, tmp_path, library):
    rows = [(1, "Two words"), (2, None), (2, None), (3, "Zwei Wörter, dazu ein Satz.")]
    table(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, queries.encoded_documents(spark, str(tmp_path)).collect())) == sorted(want)


def test_no_documents(spark, table, tmp_path):
    table([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.encoded_documents(spark, str(tmp_path)).count() == 0
