"""Session settings and table access for the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution (coalescing and skew splitting of
# shuffles) and a UTC session, so that naive trade times never pass through a zone. Parquet
# files of ids and years take ten times their size or more in memory; by the size on disk alone,
# joins would send tables of every history through the driver. Folders are listed by a few hundred
# tasks; by default each account's folder of broker files takes a task of its own, up to 10,000.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a running session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of a data folder, stored as `<base>/<name>.parquet`."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, from `spark.checkpoint.dir`.

    On a cluster the setting is required. A local session without it gets a fresh folder
    of its own, set as its checkpoint folder, since every task then runs on this machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="lotwise-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a writing job, under the shared folder."""
    return f"{shared_dir(spark)}/outputs/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint folder at `spark.checkpoint.dir` when it is not set yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as a parquet table in the shared folder and continue from the written copy.

    Used for frames that a job reads several times (the ledger, the replay output), so
    their plan runs once, in one job, and a lost executor recomputes from the written
    table rather than from the raw scan.
    """
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
