"""Session-level settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep checkpoints, scratch tables and their warehouse there so that a
    lost executor or a restarted driver finds them.  Only a local-mode session
    without the setting gets a private temporary folder (as in tests); a
    cluster session without it is an error, never a machine-local fallback.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running playstar jobs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playstar-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/playstar/{label}-{uuid.uuid4().hex[:12]}"


# Session settings the jobs are tuned for.  Adaptive execution re-plans joins
# and shuffles at runtime (broadcast of small sides, skewed-partition
# splitting, partition coalescing).  Case mapping through the JVM instead of
# ICU gives the same lower-casing of letters and avoids a one-time ICU
# initialisation of tens of seconds in every JVM that first lower-cases
# non-ASCII text.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.icu.caseMappings.enabled": "false",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set :data:`RECOMMENDED_CONF` on a session (runtime SQL settings only)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
