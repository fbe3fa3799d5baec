"""Session helpers: a configured SparkSession and the shared work folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here assumes: AQE for runtime re-planning (partition coalescing and
# skew-join splitting of hot keys such as a single gene holding a tenth of all annotations),
# and UTC as the session zone so timestamps render the way the stored instants are meant.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "helixnet", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder that job outputs and lineage cuts go to.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh private folder, which then also becomes its checkpoint dir.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="helixnet-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``; never reused."""
    return f"{work_root(spark).rstrip('/')}/helixnet/{job}/{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its own file system, which need not be the driver's disk."""
    p, fs = _hadoop_path(spark, path)
    return fs.getFileStatus(p).isDirectory()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern (a driver-side listing of names, not of data)."""
    p, fs = _hadoop_path(spark, pattern)
    found = fs.globStatus(p)
    return [] if found is None else [str(f.getPath().toString()) for f in found]


def cut_lineage(df):
    """Checkpoint ``df`` into the session's shared checkpoint folder (set up on first use)."""
    work_root(df.sparkSession)
    return df.checkpoint()
