"""Builders for source test data. Tests specify only the columns they need; unset columns are null."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadline.sources.schemas import SCHEMAS, to_ddl

RUN_DATE = date(2025, 6, 15)

at = datetime.fromisoformat


def snapshot_row(
    order: str | None = "PO000001",
    line: int = 1,
    taken: str = "2025-06-01",
    **columns: object,
) -> dict:
    """Build a snapshot row for an open order line. ``columns`` override the defaults."""
    key_fields = {
        "document_number": order,
        "line_id": line,
        "item": "ITEM",
        "snapshot_datetime": at(taken),
    }
    return {
        **key_fields,
        "final_status": "Pending Receipt",
        "quantity": 10,
        "quantity_fulfilled": 0,
        **columns,
    }


def milestone_row(order: str = "PO000001", line: int = 1, **columns: object) -> dict:
    return {
        "po_number": order,
        "line_id": line,
        "item": "ITEM",
        "final_status": "Pending Receipt",
        **columns,
    }


def sheet_row(
    sheet: str,
    key: str | None,
    main: str | None = None,
    side: str | None = None,
    **columns: object,
) -> dict:
    return {
        "sheet": sheet,
        "key_cell": key,
        "main_cell": main,
        "side_cell": side,
        **columns,
    }


def event_row(log_name: str, occurred_at: str, **columns: object) -> dict:
    return {
        "log_name": log_name,
        "approximate_ts": at(occurred_at),
        "snapshot_date": at(occurred_at),
        **columns,
    }


def stage(stage_id: str, *predecessors: str | dict | None, **columns: object) -> dict:
    entries = [
        {"source": entry} if isinstance(entry, str) else entry for entry in predecessors
    ]
    defaults = {
        "stage_name": f"Stage {stage_id}",
        "team_owner": "Team",
        "process_type": "step",
        "critical_path": True,
    }
    return {"stage_id": stage_id, "preceded_by": entries, **defaults, **columns}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named schema. ``row_id`` and ``sequence_number`` default to input order."""
    numbered_rows = [
        {"row_id": index, "sequence_number": index, **row}
        for index, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        numbered_rows, to_arrow_schema(StructType.fromDDL(to_ddl(SCHEMAS[name])))
    )


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), to_ddl(SCHEMAS[name]))


def write_tables(output_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write every source table to ``output_dir`` as Parquet. Unspecified tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_key(df: DataFrame, key: str, *values: str) -> dict:
    rows = df.select(key, *values).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} is not unique"
    return {row[0]: tuple(row[1:]) if len(values) > 1 else row[1] for row in rows}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
