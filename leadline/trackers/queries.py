"""Tracker sheet queries over a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadline.domain import DEFAULT_RUN_DATE
from leadline.sources.tables import read_table
from leadline.trackers.blockers import compute_blocker_ages, get_first_blockers
from leadline.trackers.gates import get_gate_verdicts
from leadline.trackers.sheets import filter_current_rows


def tracker_blocker_texts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the blocker per key for each of the eleven blocker sheets, with a default for empty cells."""
    return get_first_blockers(
        filter_current_rows(read_table(spark, data_dir, "tracker_rows"), run_date)
    )


def tracker_gate_statuses(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the verdict per key for the six sheets that approve payments, pickups and releases."""
    return get_gate_verdicts(
        filter_current_rows(read_table(spark, data_dir, "tracker_rows"), run_date)
    )


def blocker_ageing(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return how long each entry on the current daily sheets has been carried over."""
    return compute_blocker_ages(read_table(spark, data_dir, "tracker_rows"), run_date)
