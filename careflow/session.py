"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, driver_memory: str = "16g") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.driver.memory", driver_memory)
        .appName("careflow")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediates, sinks and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh folder of its own, so tests can run anywhere.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="careflow-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/careflow/{job}/{uuid.uuid4().hex}"


def reliable_checkpointer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a DataFrame to the shared work folder and returns it read back.

    This cuts the lineage, outlives lost executors, and gives Spark the true size of the rows.
    (``DataFrame.checkpoint`` keeps the estimates of the plan it cuts; in a loop of joins they
    multiply until the driver runs out of memory.)  The folder stays until the work folder is cleared.
    """
    folder = run_dir(spark, "steps")
    steps = itertools.count()

    def written(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(steps)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return written
