"""Session settings and storage locations shared by every job."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Session option naming the folder where jobs write their output tables and models.
OUTPUT_DIR_OPTION = "spark.tillcast.output.dir"

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "tillcast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs are written for.

    On a cluster, leave ``master`` unset so spark-submit decides; the shuffle
    partition count, checkpoint folder and output folder come from the
    cluster's own configuration when it sets them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _shared_root(spark: SparkSession) -> str | None:
    """The checkpoint folder as the cluster names it, which is the same for later sessions."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = None if configured else spark.sparkContext.getCheckpointDir()
    # Spark gives each session a folder of its own below the one that was set.
    return configured or (current and current.rstrip("/").rpartition("/")[0])


def _start_folder(spark: SparkSession) -> str:
    """Where the session was started; Python may have changed its folder since."""
    return spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")


def output_root(spark: SparkSession) -> str:
    """Folder for written tables and models: the session option, else the warehouse.

    With executors of their own, the default warehouse may lie on each one's own
    disk, where others can't read what a task wrote. The checkpoint folder, which
    Spark needs shared, takes its place; a cluster without one is an error.
    """
    root = spark.conf.get(OUTPUT_DIR_OPTION, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        master = spark.sparkContext.master
        unshared = root.removeprefix("file:").rstrip("/") == os.path.join(_start_folder(spark), "spark-warehouse")
        if unshared and master.partition("[")[0] != "local":
            shared = _shared_root(spark)
            if not shared and master.startswith("local-cluster"):
                return root.rstrip("/")
            if not shared:
                raise ValueError(f"set {OUTPUT_DIR_OPTION}, spark.sql.warehouse.dir or spark.checkpoint.dir to a folder that all machines share")
            root = f"{shared.rstrip('/')}/tillcast-output"
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def fresh_output_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the output root, for one run of a job."""
    return output_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def written_table(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` into a new folder of this run and return it as read back."""
    path = fresh_output_path(table.sparkSession, "tables", name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within this block, shuffle files go as soon as the query that wrote them has ended.

    Otherwise they stay until the driver's memory is cleared of the query, so that
    a job of many written steps holds the files of all of them.
    """
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)


def cut_lineage(df, spark: SparkSession):
    """Materialise ``df`` once and return a DataFrame that reads it back.

    Writes a parquet table into the shared folder named by
    ``spark.checkpoint.dir`` (or below the output root when the cluster names
    none) and reads it back: the plan runs a single time (``checkpoint()``
    would run it twice unless cached), and the data survives the loss of an
    executor.
    """
    root = checkpoint_root(spark)
    if root:
        path = f"{root.rstrip('/')}/tillcast-{uuid.uuid4().hex}"
    else:
        path = fresh_output_path(spark, "lineage", "step")
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
