"""Test the models on held-out data and with insufficient training data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from leadline.definitions import get_definition_sql
from leadline.models import queries
from leadline.models.late_risk import placed_lines, score_late_risk
from leadline.models.transit_days import (
    FIXED_ALLOWANCE_DAYS,
    get_departed_shipments,
    predict_transit_days,
)
from leadline.models.vendor_segments import NUM_SEGMENTS, with_segments
from leadline.sources.tables import read_table
from leadline.sources.versions import Versions
from tests.builders import (
    RUN_DATE,
    at,
    collect_by_key,
    milestone_row,
    snapshot_row,
    table,
)
from tests.comparison import assert_same_rows, run_sql


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def reference_kmeans(points: np.ndarray, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).permutation(points)[:NUM_SEGMENTS]
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


def test_late_risk_model_meets_minimum_auc(spark, data_root, tmp_path):
    predictions = queries.late_delivery_risk(
        spark, str(data_root / "sf0.1"), str(tmp_path)
    ).collect()
    assert min(row.due_date for row in predictions) == date(2025, 4, 1)
    assert all(
        0 <= row.late_probability <= 1
        and (row.was_late is None) == (row.due_date >= RUN_DATE)
        for row in predictions
    )
    late_scores, on_time_scores = (
        np.array([row.late_probability for row in predictions if row.was_late is label])
        for label in (True, False)
    )
    assert (np.sign(late_scores[:, None] - on_time_scores).mean() + 1) / 2 >= 0.63
    assert PipelineModel.load(
        Versions(spark, f"{tmp_path}/late_risk_model").current()
    ).stages


def test_late_risk_scores_have_no_label_leakage(spark, small_dir, tmp_path):
    cutoff = date(2025, 4, 1)
    lines_df = placed_lines(
        read_table(spark, small_dir, "po_snapshots"),
        read_table(spark, small_dir, "stage_dates"),
    )
    flipped_labels_df = lines_df.withColumn(
        "is_late", F.col("is_late") == (F.col("due_date") < F.lit(cutoff))
    )
    original_scores, flipped_scores = (
        {
            row[:2]: row.late_probability
            for row in score_late_risk(df, cutoff, RUN_DATE, str(tmp_path)).collect()
        }
        for df in (lines_df, flipped_labels_df)
    )
    assert original_scores == pytest.approx(flipped_scores, abs=1e-6)


def test_late_probability_is_50_percent_without_training_data(spark, tmp_path):
    planned_fields = {"planned_prd": at("2025-03-01 18:00")}
    snapshots_df = table(
        spark,
        "po_snapshots",
        snapshot_row(line=1, **planned_fields),
        snapshot_row(line=2, **planned_fields),
        snapshot_row(line=3),
    )
    deliveries = [
        milestone_row(line=n, actual_delivery_date=at(day))
        for n, day in ((1, "2025-04-25 23:00"), (2, "2025-04-26"))
    ]
    lines_df = placed_lines(snapshots_df, table(spark, "stage_dates", *deliveries))
    predictions_df = score_late_risk(
        lines_df, date(2025, 4, 1), RUN_DATE, str(tmp_path)
    )
    assert collect_by_key(predictions_df, "line_id", "was_late") == {1: False, 2: True}
    assert collect_by_key(
        predictions_df, "line_id", "late_probability"
    ) == pytest.approx({1: 0.5, 2: 0.5})


def test_transit_model_outperforms_mean_baseline(spark, medium_dir):
    shipments_df = get_departed_shipments(
        read_table(spark, medium_dir, "shipment_headers")
    )
    baseline_days = (
        shipments_df.where("arrived_on < DATE '2025-03-01'")
        .agg(F.avg("actual_days"))
        .first()[0]
    )
    predictions_pdf = queries.transit_days_model(spark, medium_dir).toPandas()
    assert (
        len(predictions_pdf)
        == shipments_df.where("left_on >= DATE '2025-03-01'").count()
    )
    assert predictions_pdf.predicted_days.between(0, 365).all()
    arrived_pdf = predictions_pdf.dropna()
    mae = (arrived_pdf.predicted_days - arrived_pdf.actual_days).abs().mean()
    assert mae <= 0.7 * (baseline_days - arrived_pdf.actual_days).abs().mean()


def test_transit_model_falls_back_to_fixed_allowance_without_training_data(
    spark, tmp_path
):
    header = {
        "shipment_number": "S1",
        "actual_shipping_date": at("2025-04-02"),
        "actual_arrival_date": at("2025-04-01"),
    }
    shipments_df = get_departed_shipments(table(spark, "shipment_headers", header))
    (row,) = predict_transit_days(
        shipments_df, date(2025, 3, 1), str(tmp_path)
    ).collect()
    assert (row.actual_days, row.predicted_days) == (
        None,
        pytest.approx(FIXED_ALLOWANCE_DAYS),
    )


def test_vendor_segment_inertia_is_comparable_to_reference_kmeans(spark, medium_dir):
    vendors_df = queries.vendor_delay_segments(spark, medium_dir)
    assert_same_rows(
        vendors_df.drop("segment"),
        run_sql(get_definition_sql("vendor_delay_profiles"), medium_dir),
    )
    vendors_pdf = vendors_df.toPandas()
    points = vendors_pdf.filter(like="delay_").to_numpy()
    labels = vendors_pdf.segment.to_numpy()
    assert set(labels) == set(range(NUM_SEGMENTS))
    assert compute_inertia(points, labels) <= 1.25 * min(
        compute_inertia(points, reference_kmeans(points, seed)) for seed in range(10)
    )


@pytest.mark.parametrize("vendor_count", [0, 3])
def test_clustering_handles_fewer_profiles_than_segments(spark, vendor_count):
    segments = with_segments(
        spark.range(vendor_count).selectExpr("id AS vendor_id", "1.5D AS delay_02")
    ).collect()
    assert [row.segment for row in segments] == [0] * vendor_count
