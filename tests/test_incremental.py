"""Test incrementally updated tables with late-arriving rows, duplicates, retractions and failure recovery."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadline.history.current_lines import CurrentLinesTable
from leadline.streaming.backlog import VendorBacklog
from leadline.streaming.overdue import OverdueStages
from leadline.streaming.portal import BatchSignoffs, ConfirmationAlerts, PortalActivity
from leadline.streaming.transit import ShipmentTransits
from leadline.timeline.config import graph_from_table
from leadline.warehouse.orders import open_lines
from tests.builders import (
    RUN_DATE,
    make_arrow_table,
    at,
    collect_by_key,
    event_row,
    milestone_row,
    rows_of,
    snapshot_row,
    stage,
    table,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes any given rows to a new input file and restarts the stream."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(stream, *rows):
        if rows:
            pq.write_table(
                make_arrow_table(stream.source, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        return stream.catch_up(str(input_dir))

    return write_and_process


def stop(*_):
    raise RuntimeError("stopped")


def test_lines_are_retracted_from_old_vendor_total_exactly_once_after_failure(
    spark, tmp_path, deliver, monkeypatch
):
    stream = VendorBacklog(spark, str(tmp_path / "live"))
    initial_rows = [
        snapshot_row(line=line, po_vendor="old", item_rate_eur=0.1, row_id=line)
        for line in (1, 2)
    ]
    assert rows_of(deliver(stream, *initial_rows, snapshot_row(line=3, row_id=3))) == [
        (None, 1, 10, 0.0),
        ("old", 2, 20, 2.0),
    ]

    reassigned_row = snapshot_row(
        line=1, taken="2025-06-05", po_vendor="new", item_rate_eur=0.5, row_id=4
    )
    closed_row = snapshot_row(
        line=2, taken="2025-06-05", po_vendor="old", final_status="Closed", row_id=5
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(stream.totals, "add", stop)
        deliver(stream, reassigned_row, closed_row)

    expected = [(None, 1, 10, 0.0), ("new", 1, 10, 5.0)]
    assert rows_of(deliver(VendorBacklog(spark, stream.folder))) == expected
    late_row = snapshot_row(line=2, taken="2025-06-03", po_vendor="old", row_id=6)
    assert rows_of(deliver(stream, late_row, reassigned_row, *initial_rows)) == expected


def test_large_amount_is_summed_and_retracted_without_precision_loss(
    spark, tmp_path, deliver
):
    stream = VendorBacklog(spark, str(tmp_path / "live"))
    lines = [
        snapshot_row(line=1, item_rate_eur=0.25),
        snapshot_row(line=2, item_rate_eur=1e30),
    ]
    assert rows_of(deliver(stream, *lines)) == [(None, 2, 20, pytest.approx(1e31))]
    assert rows_of(
        deliver(stream, snapshot_row(line=2, taken="2025-06-02", item_rate_eur=1.0))
    ) == [(None, 2, 20, 12.5)]


def test_late_signoff_event_updates_only_first_signoff_time(spark, tmp_path, deliver):
    def make_upload_event(day, status):
        event_fields = {
            "shipment_batch_id_pl_id": "BATCH0000001#1",
            "sequence_number": day,
        }
        return event_row(
            "packing_list", f"2025-06-0{day}", status=status, **event_fields
        )

    stream = BatchSignoffs(spark, str(tmp_path / "live"))
    assert rows_of(deliver(stream, make_upload_event(5, "rejected-ffw"))) == [
        ("BATCH0000001", "14a. Documents Missing", 5, None)
    ]
    after_late_event_df = deliver(stream, make_upload_event(2, "accepted-ffw"))
    assert rows_of(after_late_event_df) == [
        ("BATCH0000001", "14a. Documents Missing", 5, at("2025-06-02"))
    ]


def test_activity_deduplicates_events_and_counts_late_events_by_event_date(
    spark, tmp_path, deliver
):
    stream = PortalActivity(spark, str(tmp_path / "live"))
    rejection_event = event_row(
        "order", "2024-01-01 09:00", status="ocr-rejected", sequence_number=1
    )
    deliver(
        stream,
        rejection_event,
        event_row(
            "order", "2025-06-01", snapshot_date=at("2025-06-02"), sequence_number=2
        ),
    )
    late_event = event_row(
        "order", "2024-01-01 10:00", snapshot_date=at("2025-06-03"), sequence_number=3
    )
    assert rows_of(deliver(stream, rejection_event, late_event)) == [
        ("order", date(2024, 1, 1), 2, 1, 1),
        ("order", date(2025, 6, 1), 1, 0, 0),
    ]
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "live/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_alerts_are_raised_updated_and_retracted(spark, tmp_path, deliver):
    def make_order_event(order, day, status="sent"):
        return event_row("order", f"2025-06-{day:02d}", po_number=order, status=status)

    stream = ConfirmationAlerts(spark, str(tmp_path / "live"), RUN_DATE)
    alerts_df = deliver(
        stream,
        make_order_event("punctual", 1),
        make_order_event("slow", 1),
        make_order_event("fresh", 12),
    )
    assert collect_by_key(alerts_df, "po_number", "alert") == {
        "punctual": "unconfirmed",
        "slow": "unconfirmed",
    }
    alerts_df = deliver(
        stream,
        make_order_event("punctual", 4, "confirmed"),
        make_order_event("slow", 5, "confirmed"),
    )
    assert collect_by_key(alerts_df, "po_number", "alert") == {"slow": "confirmed_late"}
    next_day_alerts_df = ConfirmationAlerts(
        spark, stream.folder, date(2025, 6, 16)
    ).result()
    assert collect_by_key(next_day_alerts_df, "po_number", "alert") == {
        "slow": "confirmed_late",
        "fresh": "unconfirmed",
    }


def test_out_of_order_departure_matches_previously_ingested_receipt(
    spark, tmp_path, deliver
):
    def make_status_change(day, old_status, new_status):
        change = {
            "field_name": "Status",
            "old_value": old_status,
            "new_value": new_status,
        }
        return {
            "shipment_number": "S1",
            "changed_at": at(f"2025-06-{day:02d}"),
            **change,
        }

    headers_df = table(
        spark, "shipment_headers", {"shipment_number": "S1", "shipment_method": "Air"}
    )
    stream = ShipmentTransits(spark, str(tmp_path / "live"), headers_df)
    assert deliver(
        stream,
        make_status_change(4, "inTransit", "received"),
        make_status_change(14, "inTransit", "partiallyReceived"),
    ).isEmpty()
    assert rows_of(
        deliver(stream, make_status_change(6, "received", "inTransit")), "transit_days"
    ) == [(8,)]
    assert rows_of(deliver(stream, make_status_change(1, None, "inTransit"))) == [
        ("S1", at("2025-06-01"), at("2025-06-04"), 3, None, "Air"),
    ]


def test_alerts_use_lowest_milestone_row_id_regardless_of_arrival_order(
    spark, tmp_path, deliver
):
    stages = [
        stage("01", "po_created_date", actual_field="po_approval_date"),
        stage("02", "01", actual_field="spd_ts"),
    ]
    graph = graph_from_table(table(spark, "stage_config", *stages))
    stream = OverdueStages(
        spark,
        str(tmp_path / "live"),
        open_lines(table(spark, "po_snapshots", snapshot_row())),
        graph,
        RUN_DATE,
    )

    def get_alerts_after(row_id, **dates):
        row = milestone_row(row_id=row_id, po_created_date=at("2025-06-10"), **dates)
        return rows_of(deliver(stream, row), "stage_id", "overdue_days")

    assert get_alerts_after(5) == [("01", 5)]
    assert get_alerts_after(9, po_approval_date=at("2025-06-11")) == [("01", 5)]
    assert get_alerts_after(3, po_approval_date=at("2025-06-14 12:00")) == [("02", 0)]
    assert get_alerts_after(1, po_approval_date=at("2025-06-16")) == []


def test_alerts_reflect_run_date_and_open_lines_without_new_input(
    spark, tmp_path, deliver
):
    graph = graph_from_table(
        table(
            spark, "stage_config", stage("01", "po_created_date", actual_field="spd_ts")
        )
    )

    def get_alerts(run_date, open_line_ids, *new_rows):
        open_lines_df = open_lines(
            table(
                spark,
                "po_snapshots",
                *(snapshot_row(line=line) for line in open_line_ids),
            )
        )
        stream = OverdueStages(
            spark, str(tmp_path / "live"), open_lines_df, graph, run_date
        )
        return rows_of(deliver(stream, *new_rows), "line_id", "overdue_days")

    rows = [
        milestone_row(line=line, po_created_date=at(f"2025-06-{day}"))
        for line, day in ((1, 10), (2, 20), (3, 12))
    ]
    assert get_alerts(RUN_DATE, [1, 2], *rows) == [(1, 5)]
    assert get_alerts(date(2025, 7, 15), [1, 2]) == [(1, 35), (2, 25)]
    assert get_alerts(date(2025, 7, 15), [2, 3]) == [(2, 25), (3, 33)]


@pytest.mark.parametrize(
    ("is_critical", "status"), [(False, "Pending Receipt"), (True, "Closed")]
)
def test_alert_stream_handles_no_critical_stages_or_no_open_lines(
    spark, tmp_path, deliver, is_critical, status
):
    graph = graph_from_table(
        table(
            spark,
            "stage_config",
            stage("01", "po_created_date", critical_path=is_critical),
        )
    )
    open_lines_df = open_lines(
        table(spark, "po_snapshots", snapshot_row(final_status=status))
    )
    stream = OverdueStages(
        spark, str(tmp_path / "live"), open_lines_df, graph, RUN_DATE
    )
    for row_id in (2, 1):
        assert deliver(
            stream, milestone_row(row_id=row_id, po_created_date=at("2025-06-10"))
        ).isEmpty()


def test_merge_is_idempotent_and_handles_late_rows_and_failures(
    spark, tmp_path, monkeypatch
):
    current_lines = CurrentLinesTable(spark, str(tmp_path))
    newer_df = table(
        spark,
        "po_snapshots",
        snapshot_row(taken="2025-06-05", batch_id=None),
        snapshot_row(" "),
    )
    late_df = table(
        spark,
        "po_snapshots",
        snapshot_row(taken="2025-06-01", batch_id="B1", row_id=8),
        snapshot_row(None, row_id=9),
    )
    current_lines.merge(newer_df, "monday")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(current_lines.table, "upsert", stop)
        current_lines.merge(late_df, "tuesday")
    for load_df, load_id in (
        (late_df, "tuesday"),
        (newer_df, "monday"),
        (late_df, "tuesday"),
    ):
        CurrentLinesTable(spark, str(tmp_path)).merge(load_df, load_id)

    assert current_lines.table.applied() == ["monday", "tuesday"]
    assert rows_of(
        current_lines.table.read(), "snapshot_datetime", "first_seen", "batch_id"
    ) == [
        (at("2025-06-05"), at("2025-06-01"), None),
    ]
    quarantined_df = spark.read.parquet(
        *(version.path for version in current_lines.quarantine.finished())
    )
    assert rows_of(quarantined_df, "row_id") == [(2,), (9,)]
