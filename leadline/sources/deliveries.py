"""Split a history table into batches that an incremental job can replay in load order."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.operators.concurrency import run_concurrently


class Delivery(NamedTuple):
    """A batch stored as a Parquet folder. Its name encodes its ID range and the source table's row count."""

    name: str
    path: str


def split_into_deliveries(
    df: DataFrame, id_column: str, num_deliveries: int, landing_dir: str
) -> list[Delivery]:
    """Split rows into ``num_deliveries`` equal-width ID ranges, each in a subfolder of the new ``landing_dir``.

    Each range uses a separate filtered write, which streams its rows. A single partitioned write would make every
    task sort its entire input. No folder is created for an empty range.
    """
    min_id, max_id, row_count = df.agg(
        F.min(id_column), F.max(id_column), F.count("*")
    ).first()
    min_id, max_id = min_id or 0, max_id or 0
    range_size = (max_id - min_id) // num_deliveries + 1
    indexed_df = df.withColumn(
        "delivery",
        F.expr(f"(CAST({id_column} AS DECIMAL(20)) - ({min_id})) DIV {range_size}"),
    )
    # Null IDs fall outside every range. This write creates the folder even with no rows, and fails if it already exists.
    indexed_df.where(F.col(id_column).isNull()).write.partitionBy("delivery").parquet(
        landing_dir
    )

    def write_delivery(index: int) -> Delivery:
        start_id = min_id + index * range_size
        end_id = min_id + (index + 1) * range_size - 1
        path = f"{landing_dir}/delivery={index}"
        df.where(F.col(id_column).between(start_id, min(end_id, max_id))).write.parquet(
            path
        )
        return Delivery(f"{start_id}_to_{end_id}_of_{row_count}", path)

    non_empty_indices = sorted(indexed_df.agg(F.collect_set("delivery")).first()[0])
    return run_concurrently(
        df.sparkSession, (partial(write_delivery, index) for index in non_empty_indices)
    )
