"""Table locations and the shared work folder.

Jobs that write tables (scored outputs, parsed inputs, stream sinks and their
checkpoints) write below the folder named by ``spark.checkpoint.dir``. On a
cluster that setting must point at shared storage; only a local-mode session
without the setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` stored under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A glob that matches only the table ``name`` under ``root``.

    Streaming file sources list a directory or a glob; a glob lets one stored
    table file act as the stream's source.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session with neither gets a new temporary folder; a cluster
    session without one is an error, because executor-local folders do not
    survive executor loss.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="fitloom-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(for example an HDFS or object-store path) before running jobs "
        "that write tables or streams"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Cuts the lineage like ``DataFrame.checkpoint`` but in one pass (a
    reliable RDD checkpoint computes its input a second time to write it)
    and as a columnar table: later passes read only the columns they use,
    filters reach the file scan, and scan tasks split by
    ``spark.sql.files.maxPartitionBytes``. A lost executor costs a re-read,
    not a recomputation.
    """
    path = run_dir(spark, "checkpoints")
    df.write.parquet(path)
    return spark.read.parquet(path)
