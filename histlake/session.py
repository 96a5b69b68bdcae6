"""Session settings and table access shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("feed_batches", "customer_feed", "order_feed", "product_feed")


def prepare(spark: SparkSession) -> SparkSession:
    """Set what the jobs depend on: UTC wall-clock times and adaptive execution.

    Feed times are UTC; parsing and month or day bucketing follow the session
    zone. Adaptive execution coalesces small shuffles, turns joins with a
    small side into broadcasts after measuring it, and splits skewed
    partitions of the joins that remain.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    The parsing helpers run in Python workers, which import them by module.
    In local mode the package is zipped once per application and added like
    `--py-files`; a cluster deployment installs the package on the executors
    or passes it with `--py-files`, and nothing is written here.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="histlake-pyfiles-")
    archive = os.path.join(folder, "histlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, names in os.walk(package):
            for n in names:
                if n.endswith(".py") or n.endswith(".sql"):
                    full = os.path.join(base, n)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for written tables under the cluster's checkpoint folder.

    Uses the session's checkpoint directory (`spark.checkpoint.dir`). Only a
    local-mode session without one gets a temporary folder, set as its
    checkpoint directory too.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lake jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="histlake-"))
    return sc.getCheckpointDir()


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(spark: SparkSession, path: str, kind: str = "parquet", schema=None, base: str | None = None) -> DataFrame | None:
    """The table a job keeps at `path`, or None while nothing has been written there.

    With `base`, the folders from there down to `path` name partition values; only
    `path` is listed.

    Any other failure is raised: taking an unreadable table for an empty one would
    let the next write replace it.
    """
    reader = spark.read.format(kind)
    if base:
        reader = reader.option("basePath", base)
    try:
        return (reader.schema(schema) if schema else reader).load(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
