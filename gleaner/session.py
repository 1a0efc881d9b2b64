"""Session-level helpers: shipping the package, shared work folders, input splits."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_shipped: set[str] = set()
_roots: dict[str, str] = {}
_lock = threading.Lock()
SPREAD_BYTES = 256 << 20


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ship_package(spark: SparkSession) -> None:
    """Make ``gleaner`` importable in Python workers.

    On a cluster the package is deployed with ``--py-files`` or an
    environment; in local mode it is zipped once per session and added with
    ``addPyFile`` so that workers started from any folder can import it.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _shipped or not is_local(spark):
            return
        folder = tempfile.mkdtemp(prefix="gleaner-pyfiles-")
        path = os.path.join(folder, "gleaner.zip")
        root = os.path.dirname(_PACKAGE_DIR)
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
            for base, _dirs, files in os.walk(_PACKAGE_DIR):
                if "__pycache__" in base:
                    continue
                for f in files:
                    if f.endswith((".py", ".sql")):
                        full = os.path.join(base, f)
                        z.write(full, os.path.relpath(full, root))
        sc.addPyFile(path)
        _shipped.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent (a local session, as in tests) a fresh folder
    is created for the session; on a cluster the setting is required, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    with _lock:
        root = (spark.conf.get("spark.checkpoint.dir", None) or _roots.get(sc.applicationId)
                or sc.getCheckpointDir())
        if not root:
            if not is_local(spark):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder")
            root = _roots[sc.applicationId] = tempfile.mkdtemp(prefix="gleaner-work-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job.
    The first write creates it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever file system Spark reads
    the path from. Any failure but 'not found' is raised."""
    fs, where = _file_system(spark, path)
    return fs.exists(where)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, where = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(where)] if fs.exists(where) else []


def is_file(spark: SparkSession, path: str) -> bool:
    fs, where = _file_system(spark, path)
    return fs.exists(where) and fs.getFileStatus(where).isFile()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read from there, so that
    later steps neither repeat its work nor depend on a lost executor."""
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster before CPU-heavy Python work.

    A small input, such as a single row group, would be parsed by a few tasks. It
    is dealt out first, which moves at most ``SPREAD_BYTES`` on a cluster of any
    size; a larger input stays where it is. The size is the planner's estimate, so
    nothing runs to find it.
    """
    spark = df.sparkSession
    slots = spark.sparkContext.defaultParallelism
    split = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes"))
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return df.repartition(slots) if size < min(slots * split, SPREAD_BYTES) else df
