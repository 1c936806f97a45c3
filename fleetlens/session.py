"""A SparkSession set up for fleet-wide telemetry.

Reports are zone-independent, but the session zone is pinned to UTC so that
zoneless timestamps print as written.  Adaptive execution re-plans joins and
partition counts from measured sizes, splits skewed join partitions, and
coalesces small shuffle partitions; the shuffle partition count is sized from
the input volume so each task handles about ``target_partition_mb``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(input_gb: float | None = None, target_partition_mb: int = 256,
                     cores: int | None = None) -> dict[str, str]:
    """Settings for reading ``input_gb`` of exports with tasks of about ``target_partition_mb``."""
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if input_gb is not None:
        parts = max(int(input_gb * 1024 / target_partition_mb), cores or 1)
        conf["spark.sql.shuffle.partitions"] = str(parts)
    elif cores is not None:
        conf["spark.sql.shuffle.partitions"] = str(cores)
    return conf


def build_session(app_name: str = "fleetlens", input_gb: float | None = None,
                  checkpoint_dir: str | None = None, **overrides: str) -> SparkSession:
    """Get or create a session with :func:`recommended_conf` plus ``overrides``.

    ``checkpoint_dir`` must be a folder every executor can reach; written
    reports and stream checkpoints go below it.
    """
    builder = SparkSession.builder.appName(app_name)
    conf = recommended_conf(input_gb)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(overrides)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
