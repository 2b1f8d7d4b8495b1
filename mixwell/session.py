"""Session-level helpers: shared state folders, files and code on the cluster."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, resumable state and job output.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's
    checkpoint directory) when one is configured.  Only when neither is
    set, as in local tests, a fresh folder is made and registered.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        root = tempfile.mkdtemp(prefix="mixwell-state-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fixed sub-folder of the state root for one named job."""
    return f"{state_root(spark)}/mixwell/{name}"


def data_tag(root: str) -> str:
    """A short stable tag of a data folder, to keep per-input state apart."""
    import hashlib

    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder of the state root for one run of a job."""
    return f"{job_folder(spark, name)}/run-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Intermediate tables of one run, in a new folder of the state root.

    They outlive lost executors, and each can be dropped once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self._folder, self._stored = spark, fresh_folder(spark, job), set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and read it back."""
        df.write.option("compression", "zstd").parquet(f"{self._folder}/{name}")
        self._stored.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self._folder}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this run stored."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in self._stored & set(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(conf).delete(path, True)
            self._stored.remove(name)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it is missing)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically rename a folder this library wrote (commit of a write)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    return bool(s.getFileSystem(conf).rename(s, d))


def join_parts(spark: SparkSession, parts: str, target: str) -> None:
    """Join the part files of a written folder, in part order, to the file ``target``.

    Bytes are copied through a small buffer, so the size doesn't matter.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source, goal = jvm.org.apache.hadoop.fs.Path(parts), jvm.org.apache.hadoop.fs.Path(target)
    fs = source.getFileSystem(conf)
    names = [s.getPath().getName() for s in fs.listStatus(source)]
    out = goal.getFileSystem(conf).create(goal, True)
    try:
        for name in sorted((n for n in names if n.startswith("part-")), key=lambda n: (int(n.split("-")[1]), n)):
            part = fs.open(jvm.org.apache.hadoop.fs.Path(source, name))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(part, out, conf, False)
            finally:
                part.close()
    finally:
        out.close()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per context.

    Python UDFs and ``mapInPandas`` functions are pickled by reference to
    their module, so executors must be able to import ``mixwell``.  When
    they cannot already, the package is zipped and added with
    ``addPyFile``, the standard way to ship code to a cluster.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="mixwell-pkg-")
    zpath = os.path.join(out_dir, "mixwell.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)
