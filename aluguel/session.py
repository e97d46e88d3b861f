"""Session settings the jobs rely on, and where they keep intermediate output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes.  ANSI mode stays on (the readers use try_cast);
# the session time zone is pinned so dates derived from timestamps are stable.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Result pages are large strings: keep Arrow batches into the HTML reader small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    "spark.sql.parquet.compression.codec": "zstd",
    # Streaming state (runs waiting for page 1, card keys already counted) in
    # RocksDB on local disk, checkpointed with the query, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of JOB_CONF to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "aluguel", **extra: str) -> SparkSession:
    """A session with JOB_CONF applied; ``master`` only for local runs and tests."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    Intermediate tables and lineage cuts go there; it must be visible to every
    executor.  When the session names none, a ``_checkpoints`` folder in the
    session's warehouse (``spark.sql.warehouse.dir``, where the session's own
    tables live) is used and registered as the checkpoint folder."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run's output."""
    return f"{shared_dir(spark)}/aluguel-{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the shared
    checkpoint folder and return it read back: a lineage cut that survives
    lost executors, stored columnar and compressed (cheaper than an RDD
    checkpoint for wide text rows), and read once per later use.

    The new folder's path is appended to ``made`` when given, so a job whose
    result no longer depends on it can remove it (``remove_staged``)."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_staged(spark: SparkSession, made: list[str]) -> None:
    """Delete staging folders this run created with ``stage`` (and only those)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in made:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(conf).delete(hpath, True)
    made.clear()


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now.

    It does so once the garbage collector finds their plans unused, which may
    take half an hour on a driver with free memory; a long chain of large jobs
    would fill the disks with files that nothing reads any more."""
    spark.sparkContext._jvm.System.gc()
