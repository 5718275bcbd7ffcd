"""Spark session defaults and the shared storage folder used for written tables.

Jobs that persist intermediate or final tables (checkpoints, exports, stores,
streaming progress) write below the folder that the cluster names in
``spark.checkpoint.dir``.  On a cluster this must be a shared file system; only a
local-mode session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_STORAGE_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "riskloom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Window and model stages are CPU-heavy for their bytes: do not let adaptive
        # coalescing squeeze a small shuffle into one task.  At scale partitions are
        # far above this size, so the setting only matters for small inputs.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Exact percentiles keep a value map per group; with many groups per task the
        # default (128) switches to slow sort-based aggregation.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables, from the session's checkpoint setting.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  When neither is set and the session runs in local mode, a fresh
    private folder is created and registered as the checkpoint folder; a
    cluster session without the setting is an error, because a machine-local
    folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_STORAGE_CONF, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_STORAGE_CONF} to a shared folder: jobs write tables and checkpoints there")
        root = tempfile.mkdtemp(prefix="riskloom-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the storage root; callers name the sub-folder."""
    root = storage_root(spark)
    return "/".join([root.rstrip("/"), "riskloom", *parts])


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the storage root for one run of a job."""
    return work_path(spark, purpose, uuid.uuid4().hex)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local folder can be listed from Python."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Stages that run Python on the executors (the forest's ``applyInPandas``)
    unpickle functions by module reference.  The package is zipped on the driver
    and added with ``addPyFile``, the same mechanism as ``--py-files``; on a
    cluster where the package is installed on every executor this is harmless.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="riskloom-pkg-")
    archive = os.path.join(out_dir, "riskloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
