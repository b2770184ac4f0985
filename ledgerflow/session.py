"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# A repeated JSON member counts by its last occurrence; without this setting
# the variant parser rejects such documents outright.
_REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings every job needs (idempotent)."""
    for name, value in _REQUIRED_CONF.items():
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return None


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, registered for ``DataFrame.checkpoint``.

    The folder is the session's ``spark.checkpoint.dir``.  On a local master
    without one, a private temporary folder is registered once so that
    single-machine runs work; on a cluster the setting is required.
    """
    root = _checkpoint_root(spark)
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
        root = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"
