"""Spark session defaults and the shared storage root.

The library stores its tables under the folder named by the session's
``spark.checkpoint.dir`` (a shared, fault-tolerant folder on a cluster), so
every executor can read what another one wrote and lineage can be cut by
writing a table.  The setting is read from the session; callers that run
without one (tests, a laptop) set it themselves before calling in.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic and adaptive execution
# (runtime partition coalescing and skew-join splitting).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tutorlake", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (UTC above all)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by the session.

    When none is set, a single-machine (``local``) session gets a fresh
    temporary folder; a cluster session must name a shared one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "No shared storage folder: set spark.checkpoint.dir before running "
                "tutorlake jobs on a cluster.")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tutorlake-"))
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/")
