"""Spark session setup and tuning. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

from quintal import filesystem

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to sort-merge when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A run consists of hundreds of small stages, many of which share their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Quotes expand to 20-40 times their Parquet size in a sort or a hash table.
_STORED_BYTES_PER_PARTITION = 4 << 20
_MIN_SHUFFLE_PARTITIONS = 8
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    name: str = "quintal", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` extend and override the library defaults."""
    conf = SparkConf().setAll(list({**_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName(name).config(conf=conf).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with the given config overrides, leaving the original unchanged."""
    cloned_session = spark.newSession()
    inherited_conf = cloned_session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(name) != value:
            cloned_session.conf.set(name, value)
    return cloned_session


def tune_partitions_for_table(spark: SparkSession, path: str) -> None:
    """Tune a session to process a large Parquet table with more tasks instead of larger ones.

    The initial shuffle partition count scales with table size, and adaptive execution coalesces
    small partitions. Scans use smaller input splits unless the split size is already configured.
    """
    target_partitions = filesystem.size(spark, path) // _STORED_BYTES_PER_PARTITION
    if target_partitions < _MIN_SHUFFLE_PARTITIONS:
        return
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    if target_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or default_partitions
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, target_partitions)
    for name, value in _SMALL_SPLIT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
