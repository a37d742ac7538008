"""Corpus preparation from raw documents to a training mix, one operator per stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panefold.llm import decontaminate, line_chunks, mixing, quality, simhash
from panefold.llm.common import fresh_name, read, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches 0.3."""
    scored = quality.score_documents(docs, read(spark, data_dir, "labels"), label_col="quality")
    return scored.filter(F.col(scored.columns[-1]) >= 0.3).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages of several lines that stand in an earlier document."""
    return line_chunks.remove_repeated_chunks(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return simhash.keep_one_each(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontaminate.remove_contaminated(docs, read(spark, data_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: documents that it takes, with how often it repeats them."""
    mixed = mixing.mix(docs, weights=(5, 2, 1), share=1.5, most=2.0, quality=mixing.letter_share(F.col("text")))
    return mixed.filter(F.col(fresh_name(docs, "repeats")) > 0)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", cut_repeated_passages),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written once and read by the next."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
