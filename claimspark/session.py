"""Session helpers: the shared working folder and the table warehouse.

Jobs store their tables under a shared folder so that a lost executor never
loses published results and long lineages can be cut. The folder is the one the
cluster names in ``spark.checkpoint.dir`` (or ``spark.claimspark.warehouse`` for
the tables alone). Only a local-mode session without either setting gets a
fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.claimspark.warehouse"

# How many partitions a task writes side by side; the rows of any further ones are sorted.
OPEN_PARTITIONS = 32
OPEN_PARTITIONS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(app_name: str = "claimspark", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.sparkContext.getConf().get(key, None)
    return value or spark.conf.get(key, None) or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, tables and stream state.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. A
    local session without one gets a private folder; a cluster session without
    one is an error, since a machine-local folder would not survive the loss of
    that machine.
    """
    sc = spark.sparkContext
    configured = _conf(spark, "spark.checkpoint.dir")
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="claimspark-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the stored tables.

    ``spark.claimspark.warehouse`` when set; else a fixed folder under the
    configured ``spark.checkpoint.dir``, so loads, the incremental mart and
    stream progress persist from one application to the next; else (a local
    session) a folder under this application's checkpoint folder.
    """
    configured = _conf(spark, WAREHOUSE_CONF)
    if configured:
        return configured.rstrip("/")
    shared = shared_dir(spark)
    base = _conf(spark, "spark.checkpoint.dir")
    if base:
        return base.rstrip("/") + "/claimspark-warehouse"
    return shared.rstrip("/") + "/warehouse"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/{name}"


def new_build_id() -> str:
    """Time-ordered unique id of one build of a table."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


def write_partitioned(df: DataFrame, path: str, columns: list[str], mode: str = "errorifexists", **options: str) -> None:
    """Write ``df`` as Parquet with one folder per value of ``columns``.

    Tasks keep a file open for each partition. By default they would sort their
    rows by partition first, which takes memory for all rows of a task.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_PARTITIONS_CONF)
    conf.set(OPEN_PARTITIONS_CONF, OPEN_PARTITIONS)
    try:
        df.write.mode(mode).options(**options).partitionBy(*columns).parquet(path)
    finally:
        conf.set(OPEN_PARTITIONS_CONF, before)


def store(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new build of the table ``name`` and return the stored copy.

    Each build goes to its own folder ``<warehouse>/<name>/build=<id>`` (ids sort
    by time), so a build is published only once fully written and a frame that
    still reads an earlier build is never pulled from under it. Reading the
    stored copy back cuts the lineage: later steps that use the table several
    times scan Parquet instead of recomputing the plan.
    """
    spark = df.sparkSession
    path = f"{table_path(spark, name)}/build={new_build_id()}"
    if partition_by:
        write_partitioned(df, path, partition_by)
    else:
        df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of a folder laid out as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared folder (survives executor loss, cuts lineage)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, source: DataFrame | None = None, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a frame whose input arrives in fewer splits than the cluster has task slots.

    Raw extracts can land as a few large files with few row groups; parsing and
    writing them would then run on a few cores. ``source`` is the file scan the
    frame reads (its split count is known without running anything); a large
    input already has enough splits and passes through unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    probe = source if source is not None else df
    return df.repartition(target) if probe.rdd.getNumPartitions() < target else df
