"""SparkSession creation and configuration for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings the jobs rely on: split skewed join partitions even at the cost of an extra shuffle, and
# cap Arrow batch size, since Python workers receive whole pages and other large values.
JOB_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("skuloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(
    spark: SparkSession, extra_settings: Mapping[str, str] | None = None
) -> None:
    """Apply ``JOB_SETTINGS`` and ``extra_settings`` without overriding values already set."""
    for name, value in {**JOB_SETTINGS, **(extra_settings or {})}.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
