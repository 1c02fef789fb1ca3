"""Session settings and shared folders used by the jobs."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for all time arithmetic and formatting,
# adaptive execution so joins and shuffles are re-planned from runtime sizes.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume (UTC, AQE, skew joins)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session for tests and small runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ecolens")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python tasks of the session, once.

    Jobs whose tasks run Python call it, so the package needs no installation on
    the executors.
    """
    if any(path.endswith("/ecolens.zip") for path in spark.sparkContext.listFiles):
        return
    package = Path(__file__).parent
    archive = f"{tempfile.mkdtemp(prefix='ecolens-')}/ecolens.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(package.rglob("*.py")):
            out.write(module, module.relative_to(package.parent))
    spark.sparkContext.addPyFile(archive)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach; it
    is read, never invented. Only a local-mode session without the setting
    gets a fresh folder of its own, since there the local disk is the shared
    storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="ecolens-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder)")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    The rows are cached first, so the checkpoint writes them without
    computing them a second time. Reliable checkpoints survive the loss of
    executors, unlike cached or locally checkpointed blocks.
    """
    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    For large intermediate results (such as a repo-pair projection reused by
    several rounds) a columnar table is much cheaper to write and scan than
    a serialized RDD checkpoint, and it equally cuts the lineage.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_by_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like :func:`materialize`, with the rows bucketed and sorted by ``key``.

    Joins on ``key`` then leave this table where it is and move only the other side.
    There are as many buckets as shuffle partitions. The catalog holds the table only
    while it is being opened.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_dir(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    (df.repartition(buckets, key).write.format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(table))
    stored = spark.table(table)
    stored.schema  # resolves the files before the catalog forgets the table
    spark.sql(f"DROP TABLE {table}")
    return stored


class RoundState:
    """Per-round state of an iterative job.

    Each round's result is cached; every ``every`` rounds it is also
    checkpointed reliably, which bounds the lineage an executor loss can
    replay to a few rounds. Cached rounds that are no longer needed are
    released.
    """

    def __init__(self, every: int = 2):
        self.every = every
        self.round = 0
        self._held: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        self.round += 1
        if self.round % self.every == 0:
            out = cut_lineage(df)
            self.release()
            return out
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(df)
        return df

    def release(self) -> None:
        for d in self._held:
            d.unpersist()
        self._held = []
