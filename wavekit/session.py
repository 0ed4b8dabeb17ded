"""Session helpers: a sensible local session and the shared folders jobs use.

Jobs never invent machine-local scratch space.  Output that must be visible to
every executor (landed archive members, published tables, streaming
checkpoints) goes under folders the session names:

* ``spark.checkpoint.dir`` for checkpoints; when unset, a ``_checkpoints``
  folder under the warehouse is used and registered with the SparkContext.
* ``spark.wavekit.outputDir`` for landed files and job state; when unset, the
  SQL warehouse folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "wavekit", **conf) -> SparkSession:
    """A session configured the way the jobs in this package expect."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # archives carry whole ZIP files: bound Arrow batches by bytes too
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        # streaming de-duplication keeps all-time keys: keep state off-heap
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return posixpath.join(root.rstrip("/"), *parts)


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A shared folder for job output, from the session settings."""
    root = spark.conf.get("spark.wavekit.outputDir", None) or warehouse_dir(spark)
    return _join(root, *parts)


def checkpoint_dir(spark: SparkSession, *parts: str) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Only when the session names none, a folder under the warehouse is used and
    registered, so ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = _join(warehouse_dir(spark), "_checkpoints")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return _join(root, *parts)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme: without one, Spark's default file system is meant."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python on executors (archive unpacking, Unicode
    normalisation, stateful streaming) call this.  Clusters that install the
    package on every node set ``spark.wavekit.shipPackage=false``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    if spark.conf.get("spark.wavekit.shipPackage", "true").lower() == "false":
        return
    import os
    import tempfile
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="wavekit-pyfiles-"), "wavekit.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.join("wavekit", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
