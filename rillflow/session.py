"""Session settings and shared work folders.

Streaming checkpoints and job outputs live under the folder the cluster names
in ``spark.checkpoint.dir``, which must be on shared storage. Only when it is
unset (a local run or a test) is a fresh local folder chosen and recorded.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "rillflow",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, AQE, no UI.
    `checkpoint_dir` must be shared storage on a cluster."""
    b = SparkSession.builder.appName(app_name)
    if checkpoint_dir:
        b = b.config(CHECKPOINT_DIR_KEY, checkpoint_dir)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir`` (or an
    earlier ``setCheckpointDir``). Only a local-mode session without either
    gets a new local folder; on a cluster the setting is required."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a shared folder: streaming checkpoints and "
                "job outputs must survive the loss of any executor"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillflow-"))
        root = sc.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job under the checkpoint root; a new one per run
    unless `fresh` is False (then the same path each time, for restarts)."""
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return posixpath.join(checkpoint_root(spark), leaf)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on the file system that serves it (local, HDFS, object store)."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder on the file system that serves it."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def make_dir(spark: SparkSession, path: str) -> str:
    """Create a folder, if it is not there yet; returns its path."""
    hpath, fs = _hadoop_path(spark, path)
    fs.mkdirs(hpath)
    return path


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds. For folders of `work_dir` that the same run made."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a file at `path`, parent folders included. It appears whole or not at
    all; one that is there already is left alone and raises FileExistsError."""
    hpath, fs = _hadoop_path(spark, path)
    draft, _ = _hadoop_path(spark, posixpath.join(posixpath.dirname(path), f"_{uuid.uuid4().hex}"))
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(hpath) or not fs.rename(draft, hpath):
        fs.delete(draft, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    hpath, fs = _hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path`; empty when it does not exist."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]
