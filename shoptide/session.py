"""Spark session setup and shared checkpoint storage, so intermediate results survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AQE_INITIAL_PARTITIONS_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing each column's Python call site costs a dozen JVM calls, repeated in every batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share the codegen cache across all batches and queries to avoid recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

_LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # Every sort and aggregation allocates at least one memory page, by default tens of megabytes to zero out.
    "spark.buffer.pageSize": "2m",
    # On a local filesystem, the default checkpoint file manager spawns several processes per commit.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_STREAMING_DEFAULTS = {
    # Per-key state can exceed the heap, so store it in RocksDB and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Let AQE coalesce the partitions of cached plans, so a small batch writes only a few files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_settings_lock = threading.Lock()


def build_session(
    app_name: str = "shoptide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with ``settings`` overriding the library defaults. Jobs also run on any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_SESSION_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def create_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session in local mode."""
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        _SHUFFLE_PARTITIONS_KEY: str(cores),
    }
    return build_session(
        settings=_LOCAL_SETTINGS | resource_settings | dict(settings or {})
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, defaulting to one per core in local mode."""
    configured = spark.conf.get(_AQE_INITIAL_PARTITIONS_KEY, None) or spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    )
    if configured is None and _is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(configured or spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


@contextmanager
def streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset keys while a streaming query starts and copies the session config."""
    with _settings_lock:
        defaults = _STREAMING_DEFAULTS | {
            _SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark))
        }
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for checkpoints.

    Only a local session may leave the setting out: on a cluster, no other folder is known to be
    visible to every executor.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shoptide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{ensure_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"


def new_scratch_locations(spark: SparkSession) -> tuple[str, str]:
    """Return fresh output and checkpoint paths for a one-off job run with no prior state."""
    scratch_dir = new_scratch_dir(spark)
    return f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"


def truncate_lineage(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so that later passes and retries don't recompute it."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse across writes and unpersist it on exit. If ``eager``, fully materialise it first."""
    frame.persist()
    try:
        if eager:
            frame.write.format("noop").mode("append").save()
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession,
    first_action: Callable[[], object],
    *other_actions: Callable[[], object],
) -> None:
    """Run independent Spark actions concurrently, so that a batch's writes don't block one another."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        first_action()
        for future in futures:
            future.result()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
