"""Spark session settings for the jobs, and the shared work folder they write to."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The listing CSV is written in a legacy Cyrillic code page.
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "fleetledger", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs rely on (AQE, UTC, dynamic partition overwrite)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stages, checkpoints and written tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``). Only
    a local session without one gets a fresh private folder; a cluster session
    must name a shared folder, since executors can be lost and a local
    temporary folder would not survive them.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster session")
    d = tempfile.mkdtemp(prefix="fleetledger-")
    spark.sparkContext.setCheckpointDir(d)
    spark.conf.set("spark.checkpoint.dir", d)
    return d


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the work folder that no earlier run used."""
    import uuid

    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Run what starts inside with ``settings``; the session has its own ones again afterwards."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def ensure_conf(spark: SparkSession) -> None:
    """Apply the runtime settings a job needs on a session built elsewhere."""
    for k in ("spark.sql.legacy.javaCharsets", "spark.sql.sources.partitionOverwriteMode",
              "spark.sql.session.timeZone"):
        try:
            spark.conf.set(k, DEFAULT_CONF[k])
        except Exception:
            pass


__all__ = ["build_session", "work_dir", "new_run_dir", "session_settings", "ensure_conf", "DEFAULT_CONF", "os"]
