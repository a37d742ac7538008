"""Runnable corpus jobs, each ``(spark, data_dir) -> DataFrame``, over whole tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panefold.llm import decontaminate, language, lattice, line_chunks, mixing, quality, simhash, suffix_index, vectors
from panefold.llm.chat import format_conversations, load_ranks, read_codec
from panefold.llm.common import in_part, read
from panefold.llm.prefix_trie import prefix_trie
from panefold.llm.word_bpe import BpeColumns


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of three quarters of them."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", in_part("doc_id", 4, 2))
    labelled = language.labelled_texts(docs.filter(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", language.identify(F.col("text"), labelled).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of the same label within a cosine of 0.98, grouped; the smallest id of a group is kept."""
    found = vectors.near_vectors(read(spark, data_dir, "embeddings"), threshold=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of 150 % of all words, sources weighed 5, 2, 1 in turn and repeated twice at most."""
    docs = read(spark, data_dir, "documents")
    mixed = mixing.mix(docs, weights=(5, 2, 1), share=1.5, most=2.0, quality=mixing.letter_share(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose fingerprints over shingles of four words differ in four bits or fewer, grouped."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document belong to ten-word passages of benchmark items, and of which items."""
    found = decontaminate.find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that start earlier in the corpus."""
    found = suffix_index.remove_repeated_strings(read(spark, data_dir, "documents"), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four fifths of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", in_part("doc_id", 5, 0))
    scored = quality.score_documents(docs, read(spark, data_dir, "labels").filter(~in_part("doc_id", 5, 0)), label_col="quality")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read each one back: its turns, its trained text and its printed length."""
    ranks = load_ranks()
    sent = turns.sparkSession.sparkContext.broadcast(ranks)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read_back(ids: pd.Series, masks: pd.Series) -> pd.DataFrame:
        codec, rows = read_codec(sent.value), []
        for i, mask in zip(ids, masks):
            found, trained = codec.decode(i), codec.trained_text(i, mask)
            rows.append((len(found), digest("".join(f"{role}\n{text}\n" for role, text in found)), len(trained), digest(trained),
                         len(codec.printed(i))))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    formatted = format_conversations(turns, ranks=ranks)
    return formatted.select("conv_id", read_back("ids", "loss_mask").alias("found")).select("conv_id", "found.*")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from four fifths of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", in_part("doc_id", 5, 1).alias("held_out"))
    scored = lattice.score_texts(docs.withColumn("trained", ~F.col("held_out")), "trained",
                                 load_ranks("byte_bpe_multi_50k.tiktoken"))
    return scored.withColumn("held_out", in_part("doc_id", 5, 1))


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of several lines that an earlier document, or an earlier place, has already."""
    return line_chunks.remove_repeated_chunks(read(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    bpe = BpeColumns(spark)
    ids = read(spark, data_dir, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"))


def conversation_openings(conversations: DataFrame) -> DataFrame:
    """The trie of the conversations' shared openings, with a digest of the conversations that end at each node."""
    nodes, ends = prefix_trie(conversations)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted, so that a node's conversations are hashed as they pass, however many there are.
        node, running = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ended in zip(*[column.to_pylist() for column in batch.columns]):
                if node != (conv_id, depth):
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (conv_id, depth), hashlib.sha256(str(ended).encode())
                else:
                    running.update(f",{ended}".encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, running.hexdigest())])

    ended = (ends.select("conv_id", "depth", "ended").repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "ended")
             .mapInArrow(digests, "conv_id long, depth long, ends_sha256 string"))
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.join(ended, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nobody))


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                                      ["conv_id", "depth", "ends_sha256"])
