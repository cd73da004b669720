"""Session settings, input tables and output locations.

Every job in this library is a plain function over DataFrames.  This module
holds the few pieces they share: a session builder with settings suited to
large scans, the loader for the raw input tables, and the folders where jobs
save tables, exports and lineage cuts.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, and skewed shuffles are split.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "spark.kiln.output.dir"


def build_session(master: str | None = None, app_name: str = "kiln",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw input table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def output_root(spark: SparkSession) -> str:
    """Shared folder for saved datasets and exports.

    ``spark.kiln.output.dir`` wins; otherwise the warehouse folder, which a
    cluster places on shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder.

    The cluster names it in ``spark.checkpoint.dir``; where that is unset the
    folder lies below the output root, which is shared storage as well.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = output_root(spark) + "/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, pointing Spark at it if it is not yet in use."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def written_once(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed now and kept as Parquet below the checkpoint folder.

    For steps that many later ones read: each reads only the columns that it
    needs, and plans with their real size.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/steps/{run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_id() -> str:
    """A fresh, sortable id naming one run's output folder."""
    return time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the output root."""
    return "/".join([output_root(spark), *[p.strip("/") for p in parts]])


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` URI or bare path, else None."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)
