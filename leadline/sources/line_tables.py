"""Intermediate tables for pipeline steps, bucketed by order line so that they can be joined without a shuffle.

Spark reads bucketing metadata only from the catalog, so each table is registered under a unique name, loaded, and
immediately dropped. The data files remain in place and the catalog is left unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leadline.domain import LINE_KEY
from leadline.functions.sql import literal
from leadline.session import get_shuffle_partitions
from leadline.sources.files import Folder
from leadline.sources.scratch import materialize, write_and_read

# Prefix of the empty marker file that records the bucket count alongside the data.
_BUCKETS_MARKER = "_line_buckets_"


def write_step(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet table and return it, bucketed by ``LINE_KEY`` if those columns are present.

    The bucket count equals the session's shuffle partition count. The output of a join or window on the line key is
    then already partitioned by bucket, and a later join only needs to shuffle the other side.
    """
    if not set(LINE_KEY) <= set(rows.columns):
        return write_and_read(rows, path)
    spark = rows.sparkSession
    num_buckets = get_shuffle_partitions(rows.sparkSession)
    folder = Folder(spark, path)
    # Creating the table would delete any existing data in its folder.
    if folder.exists():
        raise FileExistsError(path)
    writer = rows.repartition(num_buckets, *LINE_KEY).write.bucketBy(
        num_buckets, *LINE_KEY
    )
    table = _opened(
        spark,
        lambda name: writer.saveAsTable(
            name, format="parquet", path=folder.qualified()
        ),
    )
    folder.touch(f"{_BUCKETS_MARKER}{num_buckets}")
    return table


def read_step(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_step`` in any session, restoring its bucketing metadata."""
    folder = Folder(spark, path)
    unbucketed_df = spark.read.parquet(path)
    bucket_counts = [
        int(name.removeprefix(_BUCKETS_MARKER))
        for name in folder.names()
        if name.startswith(_BUCKETS_MARKER)
    ]
    if not bucket_counts:
        return unbucketed_df
    bucket_spec = f"USING parquet CLUSTERED BY ({', '.join(LINE_KEY)}) INTO {bucket_counts[0]} BUCKETS"
    table_ddl = f"({unbucketed_df.schema.toDDL()}) {bucket_spec} LOCATION {literal(folder.qualified())}"
    return _opened(spark, lambda name: spark.sql(f"CREATE TABLE {name} {table_ddl}"))


def materialize_step(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows as a scratch table using ``write_step``."""
    return materialize(rows, purpose, write_step)


def _opened(spark: SparkSession, register_table: Callable[[str], object]) -> DataFrame:
    name = f"spark_catalog.default.leadline_step_{uuid.uuid4().hex}"
    register_table(name)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
