"""Where jobs write their tables, checkpoints and quarantines.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(or ``fraudlens.output.dir`` when set), never in a machine-local folder. Each
run gets a fresh sub-folder, so a job never overwrites or removes data it did
not make in the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared base folder for job output."""
    conf = spark.sparkContext.getConf()
    for key in ("fraudlens.output.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None) or conf.get(key, None)
        if value:
            return value.rstrip("/")
    if spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = conf.get("spark.master", "")
    if master.startswith("local"):
        # A single-machine session has no shared storage; a fresh temporary
        # folder stands in for it and becomes the session's checkpoint folder.
        base = tempfile.mkdtemp(prefix="fraudlens-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("fraudlens.output.dir", base)
        return base
    raise ValueError("set spark.checkpoint.dir (or fraudlens.output.dir) to a shared folder")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared base."""
    return f"{shared_dir(spark)}/fraudlens/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that a lost executor costs no
    recomputation and several readers share one pass."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_parquet(df, run_dir(spark, job)))


def append_parquet(df: DataFrame, path: str) -> str:
    """Append rows to a Parquet table folder."""
    return write_parquet(df, path, mode="append")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (on any Hadoop file system) is a folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
