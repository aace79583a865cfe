"""Session helpers: building a session, and the shared folder that jobs write tables and checkpoints to."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_SCRATCH: dict[str, str] = {}


def build_session(app_name: str = "strata", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` when set, else the context's checkpoint folder. Only a local-mode
    session without either gets a private temporary folder; a cluster session without one is an error,
    because a machine-local folder would not be visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    app = sc.applicationId
    if app not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[app] = tempfile.mkdtemp(prefix="strata-")
        sc.setCheckpointDir(_LOCAL_SCRATCH[app])
    return _LOCAL_SCRATCH[app]


def output_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Deterministic location of a written table for the inputs in ``source_dir``.

    A rerun over the same inputs lands on the same path and overwrites it.
    """
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(source_dir.rstrip("/")) or "root")
    digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:10]
    return f"{shared_dir(spark)}/strata-tables/{tag}-{digest}/{name}"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder and continue from the saved files.

    Used where a small intermediate feeds several passes (medians, then the main query), so the plan
    behind it runs once and a lost executor does not recompute it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
