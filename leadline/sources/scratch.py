"""Scratch storage in the cluster's shared checkpoint folder, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from leadline.sources.files import Folder

# Writes a DataFrame to a new path and returns a DataFrame that reads from that path.
Writer = Callable[[DataFrame, str], DataFrame]

# Maps each DataFrame returned by ``materialize`` to its scratch folder. No other folders are ever deleted.
_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPED_SCRATCH_TABLES: ContextVar[dict[str, SparkSession]] = ContextVar(
    "working tables of the innermost block"
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    path = f"{_get_checkpoint_root(spark)}/leadline-{purpose}-{uuid.uuid4().hex}"
    Folder(spark, path).create_temporary()
    return path


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return the job's folder under ``output_dir``, falling back to a scratch folder deleted on application exit."""
    return (
        f"{output_dir}/{job_name}"
        if output_dir
        else create_scratch_folder(spark, job_name)
    )


def write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows to a new Parquet table and read it back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, purpose: str, write: Writer = write_and_read
) -> DataFrame:
    """Compute a DataFrame once and return it as a scratch table.

    Unlike caching, this truncates the lineage and survives executor loss. Downstream reads also
    get column pruning and accurate size statistics.
    """
    folder = create_scratch_folder(rows.sparkSession, purpose)
    _SCOPED_SCRATCH_TABLES.get({})[folder] = rows.sparkSession
    table = write(rows, f"{folder}/rows")
    _SCRATCH_TABLES[table] = folder
    return table


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables materialized in this block on exit. Yields a function that moves a table to the outer scope."""
    outer_scope = _SCOPED_SCRATCH_TABLES.get({})
    current_scope = {}

    def retain_table(table: DataFrame) -> DataFrame:
        outer_scope[_SCRATCH_TABLES[table]] = current_scope.pop(_SCRATCH_TABLES[table])
        return table

    token = _SCOPED_SCRATCH_TABLES.set(current_scope)
    try:
        yield retain_table
    finally:
        _SCOPED_SCRATCH_TABLES.reset(token)
        for folder, spark in current_scope.items():
            Folder(spark, folder).remove_temporary()


def release(*tables: DataFrame) -> None:
    """Delete the files behind tables returned by ``materialize``. Call only after all reads have finished.

    Other DataFrames are ignored, including those derived from a materialized table.
    """
    for table in tables:
        if folder := _SCRATCH_TABLES.pop(table, None):
            Folder(table.sparkSession, folder).remove_temporary()


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="leadline-"))
    return context.getCheckpointDir()
