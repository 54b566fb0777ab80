"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("skysift")


def build_session(master: str | None = None, app: str = "skysift", **conf: str) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    Adaptive execution stays on so shuffle partition counts and skewed
    joins are re-planned at run time; the UI stays off.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written tables.

    It is read from the session's ``spark.checkpoint.dir``. Only a local
    session without that setting gets a fresh folder of its own; on a
    cluster the setting is required, since a machine-local folder would
    not be visible to every executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="skysift-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base.rstrip("/")


def new_output_path(spark: SparkSession, job: str) -> str:
    """A path that no earlier run used, under the shared folder."""
    return f"{shared_dir(spark)}/skysift/{job}/{uuid.uuid4().hex}"
