"""Session settings and the shared work folder that jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC event time and adaptive execution.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(app_name: str = "leaguelens", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (every timestamp the jobs read or write is UTC), take the last
    value where a JSON message repeats a key, and let adaptive execution coalesce the partitions of
    cached lookup sides."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local session
    without the setting gets a fresh folder of its own, which is then also
    registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            root = current
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="leaguelens-")
            spark.conf.set("spark.checkpoint.dir", root)
        else:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for leaguelens jobs")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root.rstrip("/")


class Workspace:
    """Where a job's stored tables, models and stream checkpoints live.

    One workspace per input dataset: the folder name carries a digest of the
    input location, so outputs of different datasets never mix.
    """

    def __init__(self, root: str, dataset: str):
        tag = hashlib.sha1(dataset.encode("utf-8")).hexdigest()[:12]
        base = os.path.basename(dataset.rstrip("/")) or "data"
        self.root = f"{root}/leaguelens/{base}-{tag}"

    @classmethod
    def for_session(cls, spark: SparkSession, dataset: str) -> "Workspace":
        return cls(checkpoint_root(spark), dataset)

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def stream(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    def files(self, name: str) -> str:
        return f"{self.root}/files/{name}"
