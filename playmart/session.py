"""Session helpers: shared folders and a local session for tests and tools."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "playmart.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut long lineages with ``DataFrame.checkpoint()`` into this folder, and
    write their tables below it unless ``playmart.warehouse.dir`` names another.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set on this session")
    sc = getattr(spark, "sparkContext", None)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Root of the tables built from the raw tables in ``source_dir``.

    Each source folder gets its own warehouse, so catalogues of different sizes
    never overwrite each other's models.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None) or f"{checkpoint_dir(spark)}/playmart-warehouse"
    tag = hashlib.md5((source_dir if "://" in source_dir else os.path.abspath(source_dir)).encode()).hexdigest()[:10]
    name = os.path.basename(os.path.normpath(source_dir)) or "catalogue"
    return f"{base.rstrip('/')}/{name}-{tag}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "playmart") -> SparkSession:
    """A local session for tests and tools; a cluster supplies its own settings.

    The checkpoint folder is set only where the session lacks one.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="playmart-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    checkpoint_dir(spark)
    return spark
