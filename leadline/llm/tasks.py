"""Helpers for running Arrow-based Python functions on executors and materializing their results."""

from __future__ import annotations

import io
import threading
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadline.sources.files import Folder
from leadline.sources.scratch import materialize, create_scratch_folder

# Maximum amount of Arrow data converted to Python objects at a time.
MAX_BATCH_BYTES = 2 << 20

_MODULE_ARCHIVE_NAME = "leadline-modules.zip"
_DISTRIBUTION_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ShuffleCleanupContext:
    """Enables session-wide shuffle cleanup while any thread is writing; the last writer restores the setting."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._writers: Counter[SparkSession] = Counter()
        self._before: dict[SparkSession, str] = {}

    @contextmanager
    def __call__(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            self._before.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
            self._writers[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield
        finally:
            with self._lock:
                self._writers -= Counter([spark])
                if spark not in self._writers:
                    spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._before.pop(spark))


_shuffle_cleanup = _ShuffleCleanupContext()


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder and delete its shuffle files to free disk space."""
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows, purpose)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield each output batch as a sequence of columns."""
    arrow_schema = _prepare_arrow_execution(rows.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def flat_map(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and flatten the rows it yields."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in split_batches(batches):
            yield columns_of(
                output_row for row in rows_of(batch) for output_row in func(*row)
            )

    return map_partitions(rows, process_partition, schema)


def map_groups(
    dfs: Sequence[DataFrame], key: str, func: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each group of one DataFrame or cogroup of two. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_execution(dfs[0].sparkSession, schema)
    first, *others = (df.groupBy(key) for df in dfs)
    if others:
        return first.cogroup(*others).applyInArrow(
            lambda left, right: _to_arrow_table(func(left, right), arrow_schema), schema
        )
    return first.applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), schema
    )


def make_struct_udf(
    spark: SparkSession, func: Callable[..., Iterable[tuple]], schema: str
) -> Callable[..., Column]:
    """Build a struct-valued Arrow UDF from a function that takes a list per column and returns a tuple per row."""
    struct_type = pa.struct(_prepare_arrow_execution(spark, schema))

    def compute(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        results = (
            func(*(column.to_pylist() for column in chunk.columns))
            for chunk in split_batches([batch])
        )
        return pa.concat_arrays(
            [pa.array(list(result), struct_type) for result in results]
        )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for every filter on its result.
    return F.arrow_udf(compute, schema).asNondeterministic()


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively split batches until each fits in ``max_bytes`` or has a single row."""
    for batch in batches:
        if batch.nbytes <= max_bytes or len(batch) <= 1:
            yield batch
        else:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )


def rows_of(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def columns_of(rows: Iterable[tuple]) -> list[tuple]:
    return list(zip(*rows))


def _to_arrow_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    if not len(columns):
        return schema.empty_table()
    return pa.table(
        [
            pa.array(values, field.type)
            for values, field in zip(columns, schema, strict=True)
        ],
        schema,
    )


def _prepare_arrow_execution(spark: SparkSession, schema: str) -> pa.Schema:
    with _DISTRIBUTION_LOCK:
        _distribute_library(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _distribute_library(spark: SparkSession) -> None:
    """Ship Leadline's modules to the executors once per application, so it does not need to be installed there."""
    if any(
        name.endswith(_MODULE_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
    ):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(spark, "modules")
    Folder(spark, folder).write(_MODULE_ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{_MODULE_ARCHIVE_NAME}")
