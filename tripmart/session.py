"""Where a job keeps its intermediate and output tables.

Jobs that write (refreshes, streams, partitioned copies) need a shared,
reliable folder. The cluster names one in ``spark.checkpoint.dir``; it is
read from the session. Only a local session without one gets a private
temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up if a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-checkpoints-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    stamp = datetime.now().strftime("%Y%m%d-%H%M%S")
    return f"{root}/tripmart/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` in full into the checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def now() -> datetime:
    """The load clock: local wall time without zone, to the microsecond."""
    return datetime.now()
