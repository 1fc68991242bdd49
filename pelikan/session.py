"""Session helpers: a local session for tests and tools, and the shared folder.

Jobs that write tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``.  On a local master with no such setting a fresh
temporary folder is created and registered, so tests and laptops work; on a
cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def local_session(app: str = "pelikan", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session; set only when unset on a local master.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="pelikan-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def tables_dir(spark: SparkSession, inputs: str) -> str:
    """Where jobs over the tables in ``inputs`` write their own tables.

    ``pelikan.tables.dir`` wins when set; otherwise a folder in the one that
    ``spark.checkpoint.dir`` names, which outlives the session; only where
    neither is set, one of the session.  The name carries a fingerprint of the input location so that
    restartable jobs over different inputs never see each other's progress.
    """
    lasting = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    root = spark.conf.get("pelikan.tables.dir", None) or f"{lasting.rstrip('/')}/pelikan-tables"
    norm = os.path.abspath(inputs) if "://" not in inputs else inputs
    tag = hashlib.sha1(norm.encode()).hexdigest()[:10]
    base = os.path.basename(norm.rstrip("/")) or "tables"
    return f"{root.rstrip('/')}/{base}-{tag}"


def ship_package(spark: SparkSession) -> None:
    """Makes the ``pelikan`` package importable by Python workers (once per session).

    Needed only when the package is not installed on the workers: it is
    zipped into the shared folder and added with ``addPyFile``.
    """
    import pelikan

    pkg_dir = os.path.dirname(os.path.abspath(pelikan.__file__))
    if "site-packages" in pkg_dir or spark.conf.get("pelikan.shipped", "") == "1":
        return
    import zipfile

    target = shared_dir(spark)
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        local = tempfile.mkdtemp(prefix="pelikan-pkg-")
    archive = os.path.join(local, "pelikan-package.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("pelikan.shipped", "1")
