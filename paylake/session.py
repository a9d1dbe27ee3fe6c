"""Session settings and the shared work folder.

Jobs that write tables (ingest, exports, graph store, compaction) write below
the folder that the cluster names in ``spark.checkpoint.dir``. On a cluster
that folder is shared storage; only a local-mode session without the setting
gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# broadcast decisions, partition coalescing and skew-join splitting).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.ui.explainMode": "formatted",
}


def build_session(master: str = "local[*]", app: str = "paylake", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session for local runs and tests. Cluster jobs use the session they are given."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**SESSION_DEFAULTS, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
                       "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Jobs compute calendar dates and hours in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    a local-mode session without one gets a new temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    folder = tempfile.mkdtemp(prefix="paylake-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


_OWNED_DIRS: set[str] = set()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, below :func:`work_dir`."""
    path = f"{work_dir(spark)}/paylake/{job}/{uuid.uuid4().hex}"
    _OWNED_DIRS.add(path)
    return path


def write_mode(path: str) -> str:
    """'overwrite' inside a folder this process made with :func:`run_dir`, else 'errorifexists'.

    Jobs never delete a folder they did not create in the same run: a caller who
    names an existing folder gets an error instead of losing its contents.
    """
    p = path.rstrip("/")
    return "overwrite" if any(p == d or p.startswith(d + "/") for d in _OWNED_DIRS) else "errorifexists"
