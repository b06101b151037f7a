"""Session helpers: shared work folders and small file-system operations.

Jobs that must cut lineage or stage data write under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared, reliable file system on a real
cluster).  A private folder is only created when that setting is missing and
the session runs in local mode, as in tests.
"""

from __future__ import annotations

import functools
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, creating a local one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
                "checkpoints and staged tables"
            )
        # spark.checkpoint.dir cannot be changed on a running session; the
        # context's checkpoint folder is set instead and found here next time.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="patronage-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/patronage/{purpose}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, source: str, name: str) -> str:
    """The folder of a table loaded from ``source``; the same for every run, so that a rerun replaces it."""
    return f"{checkpoint_root(spark)}/patronage/tables/{hashlib.sha256(source.encode()).hexdigest()[:16]}/{name}"


@functools.lru_cache(maxsize=1)
def _path_class(jvm):
    """Hadoop's ``Path``, found once: finding it takes far longer than most calls for a file."""
    return jvm.org.apache.hadoop.fs.Path


def _fs_path(spark: SparkSession, path: str):
    hpath = _path_class(spark.sparkContext._jvm)(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of the plain files directly inside ``path`` ending in ``suffix``."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and name.endswith(suffix) and not name.startswith((".", "_")):
            out.append(status.getPath().toString())
    return sorted(out)


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the entries that match a Hadoop glob pattern, found in one call however many folders it spans."""
    fs, hpath = _fs_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, reports) through the Hadoop file system."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, hsrc = _fs_path(spark, src)
    _, hdst = _fs_path(spark, dst)
    return bool(fs.rename(hsrc, hdst))


def set_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set when a file was last modified, in milliseconds since 1970."""
    fs, hpath = _fs_path(spark, path)
    fs.setTimes(hpath, millis, -1)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
