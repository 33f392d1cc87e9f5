"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(partitions: int = 8, app: str = "staysight") -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    On a cluster, build the session with the cluster's own launcher instead; the jobs
    only rely on adaptive execution being on and a UTC session time zone.
    """
    return (
        SparkSession.builder.master(f"local[{partitions}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join whose two sides both grow with the data.

    Spark guesses sizes from compressed files and column widths. For narrow or nested columns
    the guess can be a hundred times too small, and the whole side would be collected on the
    driver to be broadcast.
    """
    return df.hint("merge")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so later stages do not recompute its whole lineage.

    Uses a reliable checkpoint in the shared checkpoint folder when the session has one,
    so a lost executor does not lose the data; otherwise keeps a cached copy, which Spark
    can still rebuild from lineage after a loss.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    cached = df.persist()
    cached.count()
    return cached


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder, for wide tables read several times.

    A checkpoint keeps whole rows uncompressed and computes them twice. Parquet takes a small
    part of that room, and each later step reads only the columns it needs. Like checkpoints,
    the files stay in the checkpoint folder. Sessions without one keep a cached copy.
    """
    folder = checkpoint_dir(df.sparkSession)
    if not folder:
        return cut_lineage(df)
    path = f"{folder}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
