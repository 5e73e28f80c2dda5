"""Session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "spamsift",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings this library relies on.

    AQE stays on so joins and shuffles are re-planned from runtime sizes; the
    session time zone is UTC because every timestamp in the tables is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Run a block with these SQL settings, and put the session's own ones back afterwards."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def open_partitions(spark: SparkSession, most: int = 64) -> Iterator[None]:
    """Within this block, partitioned writes keep a file open for each folder, up to ``most`` in a task.

    Spark otherwise sorts whole rows by their folder first, and rows that hold
    texts spill. Deal rows out by folder before, so that a task fills few.
    """
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(most)}):
        yield


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the session names.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    context). It must be on storage every executor can reach; this library
    never falls back to a machine-local temporary folder on its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints "
            "and job outputs before running jobs that write tables")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/spamsift-{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def spread(df):
    """Round-robin ``df``, a table just read, when its rows would leave most cores idle through CPU-heavy text work.

    That happens with fewer partitions than the session's parallelism, and
    with a large row group, which lies in one partition whole while the others
    of its file stay empty. Rows are counted from the files' footers.
    Inputs that scan evenly are returned unchanged.
    """
    from pyspark.sql import functions as F

    target, partitions = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if partitions >= target:
        sizes = df.groupBy(F.spark_partition_id().alias("part")).count()
        largest, total = sizes.agg(F.max("count"), F.sum("count")).first()
        if (largest or 0) * target <= 2 * (total or 0):
            return df
    return df.repartition(max(target, partitions))


def bounded_broadcast(df, max_rows: int = 100_000):
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check is one small job (a limited count). Above the bound the join is
    left to the planner, which picks a shuffle join or, with adaptive
    execution, a broadcast from runtime sizes.
    """
    from pyspark.sql import functions as F

    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df
