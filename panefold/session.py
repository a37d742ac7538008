"""Spark session settings shared by the jobs.

Jobs never pick storage locations on their own: durable folders (stream
checkpoints, lineage cuts, staged outputs) live under the shared folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "panefold", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with UTC time, AQE and the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared durable folder for checkpoints, job state and staged outputs.

    It is ``spark.checkpoint.dir`` when set; otherwise the SparkContext's
    checkpoint folder, and failing that a ``_panefold`` folder under the
    session's warehouse, which holds the session's tables and so is shared
    storage on a cluster. A machine-local temporary folder is never chosen: a
    cluster whose warehouse was left at its local default is an error.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_panefold"
        if path.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        log.warning("%s is not set; keeping durable job state under %s", CHECKPOINT_CONF, path)
    return path.rstrip("/")


def ensure_shared_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``spark.checkpoint.dir`` when set; otherwise set it to ``fallback``.

    Meant for tests and single-machine runs, where no cluster setting exists.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set(CHECKPOINT_CONF, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        path = fallback
    return path.rstrip("/")


def run_folder(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of a job, under the shared durable folder."""
    return f"{shared_dir(spark)}/{job_name}/{uuid.uuid4().hex}"


@contextmanager
def replanned(spark: SparkSession) -> Iterator[None]:
    """Let Spark plan the queries inside by measured sizes, also in a stream's own session, where that is off.

    For what a micro-batch does once its rows are computed: small batches then run in few tasks, and hot keys are split in
    joins. The stream itself needs it off, as its state lies in a fixed number of partitions.
    """
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def reuse(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    For results read by several branches of a plan (a bucketed scan reads its
    input twice; firings read classified records twice): without it, Spark
    recomputes the parse and de-duplication upstream for every branch. The
    checkpoint survives lost executors, unlike a cache.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession) + "/lineage")
    return df.checkpoint(eager=True)
