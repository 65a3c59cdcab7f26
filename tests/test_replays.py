"""Tests for jobs that replay historical dates: report history and the timeline backtest."""

from __future__ import annotations

from datetime import date

import pytest
from leadline.timeline.queries import timeline_backtest
from tests.builders import at, milestone_row, rows_of, snapshot_row, stage, write_tables


def june(day):
    return date(2025, 6, day)


def test_backtest_matches_hand_calculated_metrics(spark, tmp_path):
    base_dates = {
        "po_created_date": at("2025-03-10"),
        "final_prd_date": at("2025-05-30"),
        "batch_spd": "2025-04-01",
    }
    approval_dates = {
        1: at("2025-03-15"),
        2: at("2025-03-19 23:00"),
        3: at("2025-03-27"),
        4: None,
        5: at("2025-03-14"),
    }
    data_dir = write_tables(
        tmp_path,
        # Line 6 first appears after the cutoff and is excluded. Line 1 is included even though it closed later.
        po_snapshots=[
            *(
                snapshot_row(line=n, taken="2025-03-14", prd=at("2025-04-20"))
                for n in approval_dates
            ),
            snapshot_row(line=6, taken="2025-03-15"),
            snapshot_row(line=1, taken="2025-05-01", final_status="Closed"),
        ],
        stage_dates=[
            milestone_row(
                line=1,
                **base_dates,
                po_approval_date=approval_dates[1],
                final_status="Closed",
                spd_ts=at("2025-04-22"),
            ),
            *(
                milestone_row(
                    line=n, **base_dates, po_approval_date=approval_dates.get(n)
                )
                for n in range(2, 7)
            ),
        ],
        stage_config=[
            stage(
                "approve",
                "po_created_date",
                lead_days=10,
                actual_field="po_approval_date",
            ),
            stage("ready", "final_prd_date", actual_field="spd_ts"),
            stage("pickup", "batch_spd", actual_field="spd_ts"),
        ],
    )
    # Approvals due on March 20 came 5 days early, 1 hour early and 7 days late. No pickup date was known at the cutoff.
    assert rows_of(timeline_backtest(spark, data_dir)) == [
        ("approve", 4, 3, 1, 2, pytest.approx(1 / 3), pytest.approx(13 / 3)),
        ("pickup", 0, 0, 0, 0, None, None),
        ("ready", 5, 1, 1, 0, 2.0, 2.0),
    ]
    assert (
        rows_of(
            timeline_backtest(spark, data_dir, date(2025, 1, 1)),
            "projected",
            "mean_error",
        )
        == [(0, None)] * 3
    )
