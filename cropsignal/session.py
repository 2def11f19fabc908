"""Session-level helpers: where jobs keep the tables they land."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.cropsignal.workDir"
SHIPPED_CONF = "spark.cropsignal.shipped"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for landed tables, checkpoints and model bundles.

    Uses ``spark.cropsignal.workDir`` when set, else the cluster's
    ``spark.checkpoint.dir``. Only a local-mode session without either
    gets a fresh temporary folder, and it is recorded as the checkpoint
    directory so later calls reuse it. A cluster session must name one,
    because executors cannot share a machine-local folder.
    """
    conf = spark.conf
    configured = conf.get(WORK_DIR_CONF, None) or conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.cropsignal.workDir) to a folder "
            "shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="cropsignal-")
    spark.sparkContext.setCheckpointDir(folder)
    conf.set(WORK_DIR_CONF, folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The SparkContext's checkpoint folder, set under the work folder if unset.

    Reliable ``DataFrame.checkpoint()`` and MLlib's periodic checkpoints need
    it; a session that names only ``spark.cropsignal.workDir`` gets
    ``<work dir>/checkpoints``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{work_dir(spark)}/checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def input_tag(*parts) -> str:
    """Short stable tag for a set of inputs and parameters.

    Jobs that land results under the work folder name them by this tag, so a
    rerun over the same inputs finds what an earlier run stored.
    """
    text = "|".join(os.path.abspath(p) if isinstance(p, str) and os.path.exists(p) else repr(p)
                    for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers, once per session.

    Operators that run Python on the executors (pandas UDFs, ``mapInPandas``)
    call this first. It zips the installed package on the driver and hands it
    to ``addPyFile``, which distributes it with the job. A session whose
    workers already have the package installed can set
    ``spark.cropsignal.shipped=true`` to skip it.
    """
    if spark.conf.get(SHIPPED_CONF, "false") == "true":
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    handle, archive = tempfile.mkstemp(prefix="cropsignal-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(SHIPPED_CONF, "true")
