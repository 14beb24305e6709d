"""Session settings and shared storage locations.

Jobs that write intermediate or published data need a folder every executor
can reach.  That folder is the one the cluster names in ``spark.checkpoint.dir``;
it is read from the session, never invented on a machine-local path.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on: UTC clock, AQE, dynamic partition overwrite."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster session must name one: every executor has to reach it.  Only a
    ``local`` session, where the one machine is the whole cluster, gets a fresh
    folder of its own when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
        root = tempfile.mkdtemp(prefix="tickframe-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_location(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tickframe/{job}/{uuid.uuid4().hex}"


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def group_listing(spark: SparkSession, least: int = 200) -> None:
    """From now on, list the folders of a dataset in a few tasks per core, not in one task per folder.

    A dataset with a folder per symbol has thousands of them, and starting a task takes far longer than
    listing one.  A lower number set by the user stays.
    """
    tasks = max(least, 4 * spark.sparkContext.defaultParallelism)
    if int(spark.conf.get(LISTING_TASKS)) > tasks:
        spark.conf.set(LISTING_TASKS, str(tasks))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tickframe`` importable in the Python workers of this session.

    Jobs that run Python on executors (grouped pandas functions, stateful streams)
    send functions of this package to the workers, which must import it.  The package
    is zipped in memory, written once to the shared work folder and added with
    ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package)))
    target = f"{work_location(spark, 'code')}/tickframe.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)
