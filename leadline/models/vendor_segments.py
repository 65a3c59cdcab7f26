"""Cluster vendors by their delays at each workflow stage."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.operators.concurrency import run_concurrently
from leadline.sources.scratch import materialize
from leadline.timeline.propagation import Timeline

# Vendor-dependent stages: confirmation, ready date, ready date reconfirmation, readiness, packing list.
VENDOR_STAGES = ("02", "08", "10", "12", "14")
MIN_MEASURED_STAGES = 10
NUM_SEGMENTS = 4
# k-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 10


def build_delay_profiles(timeline: Timeline, open_lines: DataFrame) -> DataFrame:
    """Return the mean delay per vendor stage (0 if unmeasured) for each vendor with enough measurements."""
    vendors = open_lines.where("vendor_id IS NOT NULL").select(*LINE_KEY, "vendor_id")
    stages = Timeline(
        timeline.lines.join(vendors, list(LINE_KEY)), timeline.graph, timeline.rules
    ).rows(["vendor_id"])
    mean_delays = (
        F.expr(
            f"coalesce(avg(delay_days) FILTER (WHERE stage_id = '{stage}'), 0) AS delay_{stage}"
        )
        for stage in VENDOR_STAGES
    )
    stages_by_vendor = stages.where(F.col("stage_id").isin(*VENDOR_STAGES)).groupBy(
        "vendor_id"
    )
    profiles = stages_by_vendor.agg(
        *mean_delays, F.count("delay_days").alias("measured")
    )
    return profiles.where(F.col("measured") >= MIN_MEASURED_STAGES).drop("measured")


def with_segments(profiles: DataFrame) -> DataFrame:
    """Add a k-means ``segment`` column to the output of ``build_delay_profiles``."""
    profiles = materialize(profiles, "vendor-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(
        inputCols=profiles.columns[1:], outputCol="features"
    ).transform(profiles)
    estimators = (
        KMeans(k=NUM_SEGMENTS, seed=seed, predictionCol="segment")
        for seed in range(NUM_INITIALIZATIONS)
    )
    models = run_concurrently(
        profiles.sparkSession,
        (partial(estimator.fit, features_df) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
