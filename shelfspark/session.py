"""Spark session helpers: a tuned builder and the shared working folder.

Every job that writes state, quarantines or export files puts them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be on a
filesystem all executors share (HDFS, S3, ...). Only a local-mode session with
no such setting gets a private temporary folder.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

#: Settings that suit the catalogue jobs at any size: adaptive execution
#: coalesces small shuffles and splits skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfspark", conf: dict | None = None) -> SparkSession:
    """Return a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. A local-mode session
    without it gets a fresh temporary folder; a cluster session without it is
    an error, because a machine-local folder would not survive executor loss.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="shelfspark-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/shelfspark/{purpose}/{uuid.uuid4().hex}"


_SHIPPED_TO: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Steps that run Python on executors (HTML parsing, zip handling, file
    writing) call this first. The package is zipped into the shared folder
    and added with ``addPyFile``, which is how Spark distributes Python code
    to every executor, including ones started later.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED_TO:
        return
    from .sinks.files import write_bytes

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = new_run_dir(spark, "pyfiles")
    write_bytes(target, "shelfspark.zip", buf.getvalue())
    spark.sparkContext.addPyFile(f"{target}/shelfspark.zip")
    _SHIPPED_TO.add(app)
