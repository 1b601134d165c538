"""Session-level helpers: where jobs keep written tables and stream progress.

Jobs that must survive lost executors or restarts write to the shared
folder the cluster names in ``spark.checkpoint.dir``.  The setting is read
from the session.  A local session without it (a laptop run or a test)
gets a private temporary folder; a cluster session without it is an
error, since a driver-local folder is invisible to executors.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, creating a local one if unset."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage; jobs write tables and stream progress there"
            )
        root = tempfile.mkdtemp(prefix="keelson-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s for this local session", root)
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over the given inputs, under the shared root.

    The same job over the same inputs always gets the same folder, so a rerun
    replaces (or resumes) what an earlier run wrote instead of adding to it.
    """
    digest = hashlib.sha1("\0".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/keelson/{job}/{digest}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one named Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def materialize(df):
    """Write ``df`` once as Parquet under the shared folder and return a DataFrame reading it.

    For inputs that several actions read (fitting, then applying): the
    upstream shuffles run once, later reads fetch only the columns they use,
    and a lost executor re-reads the table instead of recomputing from the
    source.  The tables of one application share a folder named by its id,
    which may be deleted when the application has ended.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/keelson/tables/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
