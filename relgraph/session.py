"""Session settings and the shared folders iterative jobs write to.

Iterative jobs (PageRank, label propagation) cut their lineage by writing each
round as a table.  Those tables live under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage (HDFS, S3, ...) so that
a lost executor or a restarted driver can still read them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "relgraph",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    Adaptive execution re-plans joins and coalesces small shuffles at run time;
    skew-join splitting protects the joins on hot names; timestamps are handled
    in UTC.  ``checkpoint_dir`` is only applied when the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder of the session, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: iterative jobs need a shared folder "
            "to store their rounds; set it on the cluster or call "
            "spark.sparkContext.setCheckpointDir(<shared path>)")
    return root


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one job's stored state."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/relgraph/{label}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def cut_lineage(df: DataFrame, keep_layout: bool = False) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage.

    With ``keep_layout`` a table that was hash partitioned on a join key joins on it
    without another shuffle.  Adaptive execution forgets the partitioning of what it
    runs, so it is off for this one step.
    """
    spark, adaptive = df.sparkSession, "spark.sql.adaptive.enabled"
    checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    before = spark.conf.get(adaptive)
    try:
        if keep_layout:
            spark.conf.set(adaptive, "false")
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set(adaptive, before)
