"""Required Spark configuration and the library's tuning settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer tuning setting read from the Spark session config. It never affects results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum estimated size of a table to broadcast.
BROADCAST_BYTES = IntSetting("spark.barsmith.broadcastBytes", 10 << 20)
# Inputs up to this size fit in one task regardless of skew, so skew detection is skipped.
SMALL_INPUT_BYTES = IntSetting("spark.barsmith.smallInputBytes", 8 << 20)
# A group is split across tasks when it exceeds both this and the average shuffle partition size.
SKEWED_GROUP_ROWS = IntSetting("spark.barsmith.heavyGroupRows", 100_000)
# On-disk input size per task. Hashing or sorting it takes roughly 40x as much memory.
TASK_INPUT_BYTES = IntSetting("spark.barsmith.taskInputBytes", 8 << 20)

_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the two runtime settings that the operators require.

    Spark applies a top-N-per-group limit before the shuffle only up to a threshold, which must
    cover the maximum of 5,000 bars per request. JSON objects with duplicate keys must be parsed
    using the last value instead of being rejected.
    """
    if int(spark.conf.get(_GROUP_LIMIT_THRESHOLD)) < 5000:
        spark.conf.set(_GROUP_LIMIT_THRESHOLD, 5000)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    return spark


def session_builder(app_name: str = "barsmith") -> SparkSession.Builder:
    """Return a builder with recommended startup settings; the caller sets master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", False)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", True)
        # A micro-batch compiles more classes than the default 100, and the next one reuses them.
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
    )
