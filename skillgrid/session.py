"""A SparkSession configured the way the skillgrid jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "skillgrid", shuffle_partitions: int | None = None) -> SparkSession:
    """Get or create a session with adaptive execution and UTC time.

    Adaptive query execution re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed ones (a single occupation code may
    carry a large share of all rating rows).
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()
