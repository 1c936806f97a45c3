"""Settings of streaming queries whose state is kept on disk."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB; the session's own settings come back after."""
    before = {name: spark.conf.get(name, None) for name in ON_DISK}
    try:
        for name, value in ON_DISK.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
