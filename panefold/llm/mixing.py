"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key scaled by its quality weight (Efraimidis and Spirakis); within a source, the
documents of the smallest keys are a weighted sample. A source's token target is met by complete passes over it first,
then by the sample whose sizes, summed in key order, come nearest to the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panefold.llm.common import WORD_PATTERN, fresh_name, stored
from panefold.session import reuse

#: Slices of the key range; only the slice in which a source's budget ends is sorted.
SLICES = 4096
#: Parts that the documents of one source are dealt to.
SPREAD = 32


def word_count(text: Column) -> Column:
    """Words between ASCII blanks; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A plain quality weight: the share of characters that are letters or spaces, from 0.05 to 1."""
    return F.greatest(F.lit(0.05), F.coalesce(1 - F.try_divide(
        F.regexp_count(text, F.lit(r"[^\p{L} ]")), F.length(text)), F.lit(0.0)))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Split ``share`` of all sizes over the sources by weight.

    ``sources`` has one row per source: ``(source, source_size long)``. Weights repeat over the sources in code-point
    order, null last. No target exceeds ``most`` times its source's size; the excess goes to the other sources by
    weight. Adds ``target``.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    # A source is full once the common level reaches size / weight; sources fill up in that order.
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    weight_left = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    levelled = (sources.withColumn("weight", weight)
                .withColumn("level", left / weight_left)
                .withColumn("full", F.col("level") * F.col("weight") >= most * F.col("source_size")))
    # The level of the first source that is not full holds for all after it.
    level = F.min(F.when(~F.col("full"), F.struct((F.col("source_size") / F.col("weight")).alias("at"), "level"))).over(everything)["level"]
    return levelled.select("source", "source_size", F.when(F.col("full"), most * F.col("source_size"))
                           .otherwise(level * F.col("weight")).cast("double").alias("target"))


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", quality: Column | None = None, seed: int = 11) -> DataFrame:
    """All rows of ``docs`` with what the mix takes of them.

    Adds ``size`` (words of the text; null: 0), ``source_size`` and ``target`` (of the document's source, in words),
    ``repeats`` (how often the mix holds the document) and ``taken`` (``repeats * size``); where ``docs`` has a column
    of such a name, the new one gets an underscore in front. ``quality`` weighs documents in the sample; null, NaN and
    weights of zero or less count as the smallest weight. Keys depend on the id and seed only, so reruns agree; rows
    of the same id share a key and are taken together. A null source is a source; an empty table stays empty.
    """
    names = {n: fresh_name(docs, n) for n in ("size", "source_size", "target", "repeats", "taken")}
    weight = F.lit(1.0) if quality is None else F.when(F.isnan(quality) | ~(quality > 1e-6), 1e-6).otherwise(F.coalesce(quality, F.lit(1e-6)))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / float(1 << 53)
    key = -F.log(uniform) / weight
    sized = docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                        key.alias("key"))
    sized = reuse(sized.withColumn("slice", ((1 - F.exp(-F.col("key"))) * SLICES).cast("int")))
    by_slice = reuse(sized.groupBy("source", "slice").agg(F.sum("size").alias("size")))
    targets = reuse(source_targets(by_slice.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
                    .withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                    .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    so_far = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last_slice = (by_slice.withColumn("before", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
                  .join(targets.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
                  .filter("before < rest").groupBy("source")
                  .agg(F.max(F.struct("slice", "before", "rest")).alias("last")).select("source", "last.*"))
    # A document is in the sample if at least half of it fits before the budget ends.
    in_slice = Window.partitionBy("source").orderBy("key")
    limit = (sized.join(last_slice.withColumnRenamed("source", "s").withColumnRenamed("slice", "l"),
                        F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("l")))
             .withColumn("end", F.col("before") + F.sum("size").over(in_slice))
             .groupBy("source").agg(F.max(F.when(F.col("end") - F.col("size") / 2 <= F.col("rest"), F.col("key"))).alias("fits"),
                                    F.min("key").alias("first")))
    # With nothing of the last slice in the sample, the sample ends just before that slice's first document.
    bounds = (targets.join(limit.select(F.col("source").alias("s"), "fits", "first"), F.col("source").eqNullSafe(F.col("s")), "left")
              .select(F.col("source").alias("_s"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
                      F.col("passes").alias("_passes"), F.col("fits").alias("_fits"), F.col("first").alias("_first"),
                      F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_salt")))
    # Written out, the table has a known size: Spark sends it to the documents if it is small, and else meets them
    # source by source in SPREAD parts.
    bounds = stored(bounds, "mix_bounds")
    renamed = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)],
                          word_count(F.col(text_col)).alias("_size"), key.alias("_key"), F.col(source_col).alias("_from"),
                          F.pmod(F.xxhash64(id_col, text_col), F.lit(SPREAD)).cast("int").alias("_part"))
    extra = F.coalesce(F.col("_key") <= F.col("_fits"), F.col("_key") < F.col("_first"), F.lit(False)).cast("long")
    return (renamed.join(bounds, F.col("_from").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_salt")))
            .withColumn("_repeats", F.col("_passes") + extra)
            .select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)], F.col("_size").alias(names["size"]),
                    F.col("_source_size").alias(names["source_size"]), F.col("_target").alias(names["target"]),
                    F.col("_repeats").alias(names["repeats"]), (F.col("_repeats") * F.col("_size")).alias(names["taken"])))
