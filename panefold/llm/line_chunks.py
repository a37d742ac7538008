"""Removal of repeated passages of several lines by content-defined chunks.

A rolling hash over the hashes of successive lines chooses where chunks may end; lines with enough words always are such
places, so that chunks are short in prose and longer among the brackets and rules of code. A chunk starts at every line
and runs to the next end. So ends and starts depend on nearby lines only, and a passage falls into the same chunks
wherever it stands. Long lines also are chunks of their own. Equal chunk hashes meet in a join; a passage is kept at its
first place and removed elsewhere, once its bytes were compared with the first.

All of it is DataFrame expressions: text never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panefold.llm.common import WORD_PATTERN, fresh_name, stored

#: One in so many pairs of successive lines ends a chunk by its hash alone.
SPARSE_ENDS = 4
#: A chunk without an end is cut after so many lines that are not blank.
MOST_LINES = 16


def line_windows(texts: DataFrame, alone_words: int, end_words: int) -> DataFrame:
    """``(_doc, start, end, hash)`` for the chunks of every ``(_doc, _text)``.

    ``start`` and ``end`` are zero-based places of lines. Blank lines are passed over, and belong to the chunk that
    spans them. A chunk has two lines at least, but for lines of more than ``alone_words`` words.
    """
    places = lambda array, keep: F.filter(F.transform(array, keep), lambda i: i.isNotNull())
    lines = (texts.select("_doc", F.split("_text", "\n", -1).alias("lines"))
             .select("_doc", "lines", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
                     places("lines", lambda line, i: F.when(line.rlike(r"\S"), i)).alias("full"))
             .select("_doc", "hashes", "full", F.transform("full", lambda i: F.regexp_count(F.get("lines", i), F.lit(WORD_PATTERN))).alias("words")))
    line_hash = lambda k: F.get("hashes", F.get("full", k))
    is_end = lambda n, k: ((n >= end_words) | (k == F.size("full") - 1)
                           | (F.pmod(F.xxhash64(line_hash(k - 1), line_hash(k)), F.lit(SPARSE_ENDS)) == 0))
    ended = lines.select("_doc", "hashes", "full", "words", places("words", lambda n, k: F.when((k > 0) & is_end(n, k), k)).alias("ends"))
    span = lambda first, last: F.struct(F.get("full", first).alias("start"), F.get("full", last).alias("end"))
    # The lines from one end up to the next all start a chunk that runs to the next.
    chunks = F.flatten(F.transform("ends", lambda end, j: F.transform(
        F.sequence(F.coalesce(F.get("ends", j - 1), F.lit(0)), end - 1), lambda k: span(k, F.least(end, k + MOST_LINES - 1)))))
    alone = F.transform(places("words", lambda n, k: F.when(n > alone_words, k)), lambda k: span(k, k))
    return (ended.select("_doc", "hashes", F.concat(chunks, alone).alias("spans"))
            .select("_doc", F.explode(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(
                F.slice("hashes", s["start"] + 1, s["end"] - s["start"] + 1)).alias("hash")))).alias("window"))
            .select("_doc", "window.*"))


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           alone_words: int = 50, end_words: int = 8) -> DataFrame:
    """``docs`` without passages that occur earlier too, and the number of lines cut.

    A passage is a chunk of two or more successive lines, or one line of more than ``alone_words`` words. Lines of
    ``end_words`` words or more always end a chunk, so with 1 every two successive lines are a passage. Its first
    occurrence, by id and place, stays, but for lines that also belong to a later one in the same document; shorter lines
    that repeat alone stay as well, and so do most pairs of very short ones, such as closing brackets. Adds
    ``lines_removed`` (long), with an underscore in front if that name is taken. A null text stays null, an empty one empty; rows that are equal in id and text are
    treated as one document and come out alike; an empty table stays empty.
    """
    removed_name = fresh_name(docs, "lines_removed")
    keyed = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)],
                        F.col(text_col).alias("_text"), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h")).alias("_doc"))
    windows = stored(line_windows(keyed, alone_words, end_words), "line_windows")
    place = F.struct("_doc", "start")
    # Written out, the side of one row per hash has a known size, and Spark can split a hash of very many windows.
    firsts = stored(windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                    .filter("first <> last").select("hash", "first"), "first_windows")
    marks = (windows.join(firsts, "hash").groupBy("_doc")
             .agg(F.collect_list(F.struct("start", "end", "hash", (place == F.col("first")).alias("is_first"))).alias("marks")))
    chunks = stored(keyed.select("_doc", "_text").join(marks, "_doc").select("_doc", "marks", F.split("_text", "\n", -1).alias("lines"))
                    .select("_doc", "lines", F.explode("marks").alias("mark"))
                    .select("_doc", "mark.*", F.array_join(F.slice("lines", F.col("mark.start") + 1, F.col("mark.end") - F.col("mark.start") + 1),
                                                           "\n").alias("chunk")), "repeated_windows")
    first_text = stored(chunks.filter("is_first").groupBy("hash").agg(F.min("chunk").alias("first_chunk")), "first_texts")
    equal = chunks.filter("not is_first").join(first_text, "hash").filter("chunk = first_chunk")
    cuts = equal.groupBy("_doc").agg(F.flatten(F.collect_set(F.sequence("start", "end"))).alias("cut"))
    split = keyed.join(cuts, "_doc", "left").withColumn("_lines", F.when(F.col("cut").isNotNull(), F.split("_text", "\n", -1)))
    left = split.withColumn("_left", F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("cut")))
    kept = F.coalesce(F.array_join(F.transform("_left", lambda i: F.get("_lines", i)), "\n"), F.col("_text"))
    return left.select(*[(kept if c.lower() == text_col.lower() else F.col(f"c{i}")).alias(c) for i, c in enumerate(docs.columns)],
                       F.coalesce(F.size("_lines") - F.size("_left"), F.lit(0)).cast("long").alias(removed_name))
