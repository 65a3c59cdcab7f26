"""SparkSession setup and the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Defaults for Leadline-specific settings. Override them like any other Spark setting.
LEADLINE_DEFAULTS = {
    # Stages, and the columns that rules test or write, add to the query plan. Inputs over these limits are rejected.
    "spark.leadline.maxStages": 1000,
    "spark.leadline.maxRuleColumns": 1000,
    # Number of hash partitions for a new upsert table.
    "spark.leadline.tableParts": 8,
    # Timeline JSON takes about 500 bytes per (line, stage) pair. It is gzipped above this many pairs.
    "spark.leadline.maxPlainJsonStages": 200_000,
}

_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

RECOMMENDED_SETTINGS = {
    # Lookups rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _FORCE_SKEW_JOIN_CONF: "true",
    # The report has about 80 stages. Cache their generated code and avoid rendering the full plan after each one.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("leadline").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def configure_existing_session(spark: SparkSession) -> None:
    """Force skew join optimization on an externally created session, unless the option is already set."""
    if spark.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_CONF, "true")


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for a Leadline setting, falling back to ``LEADLINE_DEFAULTS``."""
    return int(spark.conf.get(name, str(LEADLINE_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
