"""Where jobs keep the tables they must leave behind.

Jobs write below the shared folder that the cluster names in
``spark.checkpoint.dir``.  Each input folder gets its own area, keyed by a
digest of its path, so reruns over the same input find (and upsert into) the
same tables while other inputs never mix with them.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession

# Bumped when the layout of written tables changes, so older tables are not reused.
LAYOUT_VERSION = "v4"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  When neither is set, a bare local session gets a fresh local
    folder as its checkpoint directory; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="landfit-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def job_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Output folder of ``job`` for the tables in ``tables_dir``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(tables_dir)
    folder = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/landfit-{LAYOUT_VERSION}/{digest}/{job}"
