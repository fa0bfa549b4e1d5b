"""Session helpers, the run clock and per-run storage folders.

Jobs never write into a folder they did not create in the same run: every
run gets a fresh folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``). Only a local-mode session without that setting
falls back to a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# The logical run time used when a job is not given `now`: the close of the
# loaded trending window. Schedulers pass the real run instant; a fixed
# default keeps reruns and backfills reproducible.
DEFAULT_NOW = datetime(2024, 4, 1, 0, 0, 0, tzinfo=timezone.utc)

# The temporary folder of local sessions without a shared one.
_local_root: str | None = None

DEFAULT_JOB_NAME = "daily_statistics"
LEGACY_JOB_NAME_DEFAULT = "daily_statistics_lenient"


def resolve_now(now: datetime | None) -> datetime:
    """Return `now` as an aware UTC datetime (DEFAULT_NOW when None)."""
    if now is None:
        return DEFAULT_NOW
    if now.tzinfo is None:
        return now.replace(tzinfo=timezone.utc)
    return now.astimezone(timezone.utc)


def get_session(master: str | None = None, app_name: str = "trendhouse",
                shuffle_partitions: int | None = None) -> SparkSession:
    """Build or reuse a session configured for these jobs.

    UTC session time zone (all stored instants are UTC), AQE with skew
    handling, and the web UI off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Settings every job relies on, applied to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    When unset, local-mode sessions of this process share a fresh temporary
    folder; on a cluster this is an error, because a machine-local folder is
    not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    global _local_root
    _local_root = _local_root or tempfile.mkdtemp(prefix="trendhouse-")
    spark.sparkContext.setCheckpointDir(_local_root)
    return _local_root


@dataclass
class RunFolder:
    """A folder owned by one run, below the shared checkpoint root."""

    root: str
    run_id: str = field(default_factory=lambda: datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8])

    @property
    def base(self) -> str:
        return f"{self.root}/trendhouse-runs/{self.run_id}"

    def path(self, *parts: str) -> str:
        return "/".join([self.base, *parts])

    def within(self, name: str) -> RunFolder:
        """A folder inside this one for a step that wants its own."""
        return RunFolder(self.root, f"{self.run_id}/{name}")

    def remove(self, spark: SparkSession) -> None:
        """Delete what the run wrote here, once nothing reads it any more."""
        base = spark._jvm.org.apache.hadoop.fs.Path(self.base)
        base.getFileSystem(spark._jsc.hadoopConfiguration()).delete(base, True)


def new_run_folder(spark: SparkSession) -> RunFolder:
    return RunFolder(checkpoint_root(spark))
