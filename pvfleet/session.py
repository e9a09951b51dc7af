"""Session settings and the shared work folder.

Every job pins the session time zone to UTC: stored times are instants and all
local-calendar logic goes through explicit time-zone conversions, so results
never depend on the machine the driver runs on.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Rows that a Python worker gets at once: few, as a row can be a long text.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, keep Arrow batches small and make the package importable on executors."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per context, for the pandas-backed operators.

    The archive holds only source files. It is built on the driver's own disk
    and Spark's file server hands it to every executor, just as ``--py-files``
    does; no job data or checkpoint goes there. A deployment that already
    ships the package (``--py-files`` or an installed wheel) can set
    ``pvfleet.shipped=true`` to skip this.
    """
    sc = spark.sparkContext
    if getattr(sc, "_pvfleet_shipped", False) or spark.conf.get("pvfleet.shipped", "false") == "true":
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="pvfleet-code-")
    archive = os.path.join(folder, "pvfleet.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(package):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    sc._pvfleet_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh private
    folder, so a test run never needs a cluster path.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for job output"
        )
    root = tempfile.mkdtemp(prefix="pvfleet-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return spark.sparkContext.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job.

    The folder itself is created by whichever writer uses it.
    """
    root = checkpoint_root(spark)
    return f"{root}/pvfleet/{name}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "pvfleet") -> SparkSession:
    """A local session configured as the jobs expect (used by the CLI and tests)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
