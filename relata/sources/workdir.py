"""Working folders for jobs that write tables, versions and checkpoints.

Jobs write under the shared folder named by ``spark.checkpoint.dir``. Only a
local-mode session without that setting gets a private temporary folder; on a
cluster the setting is required, because a machine-local folder is not visible
to the executors and does not survive their loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (see module docstring)."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for relata jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="relata-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of ``job``; nothing exists there yet."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def cut(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read several times or decides what a job writes, so
    a lost executor recomputes from the checkpoint instead of the whole plan.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
