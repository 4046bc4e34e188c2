"""SparkSession setup with recommended settings for these jobs. The settings do not affect results."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Limit JIT inlining: the driver runs a lot of short-lived code, and compilation lags far behind at the default limits.
_JVM_OPTIONS = [
    "-XX:MaxInlineLevel=5",
    "-XX:InlineSmallCode=800",
    "-XX:FreqInlineSize=120",
]
# Without its native library, Hadoop spawns a subprocess for every local file and directory it creates.
_LINUX_JVM_OPTIONS = [
    "-Djdk.lang.Process.launchMechanism=VFORK",
    "-XX:+UseTransparentHugePages",
]

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single load generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark explains and validates the plan after every stage, which is slow for plans with a hundred parsed fields.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.lightweightPlanChangeValidation": "false",
    # Commits reference individual partitions; listing a few hundred on the driver is cheaper than running a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.driver.defaultJavaOptions": " ".join(
        _JVM_OPTIONS + (_LINUX_JVM_OPTIONS if sys.platform == "linux" else [])
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` as defaults, skipping any keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
