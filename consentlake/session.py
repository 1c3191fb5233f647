"""A SparkSession configured the way the lakehouse jobs expect to run at scale."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins and
# shuffle sizes from measured statistics and splits skewed partitions; time
# columns are epoch milliseconds interpreted in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def lakehouse_session(app_name: str, shared_dir: str, **overrides: str) -> SparkSession:
    """Build (or get) a session with the recommended settings and a shared folder for tables and state.

    ``shared_dir`` must be storage every executor sees (an object-store prefix
    or a distributed file system path); it becomes ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.checkpoint.dir", shared_dir)
    for key, value in {**RECOMMENDED_CONF, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
