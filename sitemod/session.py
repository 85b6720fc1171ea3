"""Session helpers: a shared work folder and the session settings jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put intermediate tables, models and outputs without a caller-given
    path under this folder, so they survive the loss of any executor and
    never land on a machine-local disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root and sc.master.startswith("local"):
        # A local-mode session runs on one machine, so a local folder is shared by all its tasks.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sitemod-checkpoint-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/sitemod/{label}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, label: str) -> str:
    """A fixed folder name under the checkpoint root, shared by jobs of one session."""
    return f"{checkpoint_root(spark)}/sitemod/{label}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever storage the path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def build_session(app_name: str = "sitemod", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and turns joins with a small measured side into broadcasts.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Exact medians use an object hash aggregate; keep it hash-based for
        # many sites per task instead of falling back to sorting after 128.
        .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "65536")
    )
    return b.getOrCreate()
