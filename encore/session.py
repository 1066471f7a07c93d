"""Session helpers: a recommended local session and the shared work folder.

Jobs that write intermediate tables, models or exports put them under the
folder named by ``spark.checkpoint.dir``; on a cluster that must be a shared
file system every executor can reach. The folder is read from the session,
never hard-coded.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on: adaptive execution re-plans joins at run
# time (broadcasting a side only when its measured size is below the
# threshold, splitting skewed partitions), and UTC keeps timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "encore") -> SparkSession:
    """A local session with the recommended settings, for trials and tests."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, models and exports.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh temporary folder, which is also
    registered as its checkpoint folder; a cluster session without one is an
    error, because a machine-local folder is not visible to executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder on a file "
            "system that every executor can reach")
    folder = tempfile.mkdtemp(prefix="encore-work-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back.

    A job that needs rows twice computes them once this way. Reading also
    forgets how the rows were partitioned, so a join on a key with very many
    rows shuffles them right before it and can split that key's partition.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_parallel(spark: SparkSession, job: Callable, arguments: Iterable, at_once: int) -> Iterator:
    """Results of ``job`` for each argument, in their order; up to ``at_once`` run side by side.

    For a few jobs that each leave much of a cluster idle. The first error ends the iteration.
    """
    with ThreadPoolExecutor(at_once) as pool:
        yield from pool.map(inheritable_thread_target(spark)(job), arguments)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
