"""SparkSession factory with recommended settings. The library does not require any of them."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Set at session startup unless the caller overrides them. DataFrame debugging records the call site
# of every column operation, which doubles the time it takes to build a plan. The Spark UI is
# disabled so that jobs do not open unexpected ports.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Applied only where the key has not been set. RocksDB keeps streaming state, such as every URL seen
# so far, on disk instead of on the executor heap.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local file system, the default manager spawns several processes per checkpoint file.
LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def get_session(
    app_name: str = "newsloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession and apply defaults for any unset config keys."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    defaults = dict(DEFAULT_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        defaults |= {
            **LOCAL_SETTINGS,
            "spark.sql.shuffle.partitions": sc.defaultParallelism,
        }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
