"""Session settings and the shared work folder.

Jobs that materialise intermediate tables or models write them below the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared storage on a
cluster. Only a local-mode session without that setting gets a default folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


WORK_DIR_SETTING = "brickwork.work.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "brickwork", driver_memory: str = "8g"
) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for materialised tables and saved models.

    Read from ``spark.checkpoint.dir``; the session setting ``brickwork.work.dir`` (a
    folder on the same shared storage) overrides it for one session, e.g. to run on fresh
    stages. A local-mode session without either gets a folder under the system temporary
    directory; any other session must set one.
    """
    override = spark.conf.get(WORK_DIR_SETTING, None)
    if override:
        return override.rstrip("/")
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    base = os.path.join(tempfile.gettempdir(), "brickwork-work")
    os.makedirs(base, exist_ok=True)
    sc.setCheckpointDir(base)
    return base


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    fs, hpath = _hadoop_fs(spark, path)
    fs.delete(hpath, True)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the given inputs' sizes and modification times.

    Materialised tables are stored under this digest, so changed inputs are never
    served from an older result.
    """
    parts = []
    for p in sorted(paths):
        fs, hpath = _hadoop_fs(spark, p)
        if not fs.exists(hpath):
            parts.append(f"{p}:absent")
            continue
        summary = fs.getContentSummary(hpath)
        status = fs.getFileStatus(hpath)
        parts.append(f"{p}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


_SHIPPED: set[int] = set()


def ensure_workers_import(spark: SparkSession) -> None:
    """Make the package importable by Python workers of a local session.

    Jobs that run Python on executors (Arrow-batched ``mapInPandas`` steps) need this
    package there. On a cluster it is installed on the executors or submitted with
    ``--py-files``; a local session that imported it from a source folder gets it as a
    zipped ``addPyFile`` once.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED or not sc.master.startswith("local"):
        return
    import brickwork

    pkg_dir = os.path.dirname(os.path.abspath(brickwork.__file__))
    if "site-packages" in pkg_dir:
        _SHIPPED.add(id(sc))
        return
    import zipfile

    target = os.path.join(tempfile.mkdtemp(prefix="brickwork-pyfiles-"), "brickwork.zip")
    root = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))
