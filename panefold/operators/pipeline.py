"""Pipelines assembled from configuration.

A spec is ``{"operators": [{"id": ...}, ...]}``; each id names a step:

* ``1`` map: one document in, one out (here the identity);
* ``2`` key by the document ``id``, then process: the key becomes a column
  that later keyed operators group on; no shuffle is spent on routing alone;
* ``3`` process: any number out per document (here exactly the document).

Specs are validated as data before anything runs; a pipeline is a fold of
``DataFrame.transform`` over its steps, so Catalyst plans the whole chain.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from panefold.functions import json as J

log = logging.getLogger(__name__)

KNOWN_STEPS = ("1", "2", "3")


def _entry_id_text(entry: Column) -> Column:
    idv = F.try_variant_get(entry, "$.id", "variant")
    t = F.schema_of_variant(idv)
    return (F.when(t == "STRING", F.try_variant_get(entry, "$.id", "string"))
            .when(t.isNull() | (t == "VOID"), F.lit(None).cast("string"))
            .otherwise(F.to_json(idv)))


def validate_specs(specs: DataFrame, name: str = "spec_name", text: str = "spec_json") -> DataFrame:
    """One row per spec: ``valid``, ``error`` (bad_json, no_operators, unknown_step) and ``steps``.

    ``steps`` are the ids as text in listed order, repeats kept; null when the
    spec is not an object or has no operators list.
    """
    doc = J.parse(F.col(text))
    d = specs.select(name, F.col(text), doc.alias("_doc"))
    is_obj = F.coalesce(J.is_object(F.col(text), F.col("_doc")), F.lit(False))
    ops_type = J.field_type(F.col("_doc"), "operators")
    has_list = F.coalesce(ops_type.startswith("ARRAY"), F.lit(False))
    entries = F.try_variant_get(F.col("_doc"), "$.operators", "array<variant>")
    steps = F.when(is_obj & has_list, F.transform(entries, _entry_id_text))
    d = d.select(name, is_obj.alias("_obj"), has_list.alias("_list"), steps.alias("steps"))
    unknown = F.exists("steps", lambda s: s.isNull() | ~s.isin(*KNOWN_STEPS))
    error = (F.when(~F.col("_obj"), "bad_json")
             .when(~F.col("_list"), "no_operators")
             .when(unknown, "unknown_step"))
    return d.select(name, error.isNull().alias("valid"), error.alias("error"), "steps")


def map_step(df: DataFrame) -> DataFrame:
    """Step 1: one row in, one row out."""
    return df.select("*")


def key_by_id_step(df: DataFrame) -> DataFrame:
    """Step 2: key by the document id (as text), then process."""
    return process_step(df.withColumn("key", F.col("doc_id")))


def process_step(df: DataFrame) -> DataFrame:
    """Step 3: emit each document once (rows without a document emit nothing)."""
    return df.filter(F.col("doc").isNotNull())


STEPS: dict[str, Callable[[DataFrame], DataFrame]] = {"1": map_step, "2": key_by_id_step, "3": process_step}


def build(steps: list[str]) -> Callable[[DataFrame], DataFrame]:
    """The composed pipeline of a validated step list; raises on an unknown id."""
    unknown = [s for s in steps if s not in STEPS]
    if unknown:
        raise ValueError(f"unknown step ids {unknown}")
    return lambda df: reduce(lambda acc, s: acc.transform(STEPS[s]), steps, df)


def run_specs(validated: list[tuple[str, bool, str | None, list[str] | None]], docs: DataFrame) -> DataFrame:
    """Run every valid spec over ``docs`` and tag rows with the spec name.

    Invalid specs are reported (logged) before any pipeline is built, and run nothing.
    """
    for name, valid, error, _ in validated:
        if not valid:
            log.warning("pipeline spec %s rejected: %s", name, error)
    runs = [build(list(steps or []))(docs).withColumn("spec_name", F.lit(name))
            for name, valid, _, steps in validated if valid]
    if not runs:
        return docs.filter(F.lit(False)).withColumn("spec_name", F.lit(None).cast("string"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), runs)
