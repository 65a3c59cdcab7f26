"""Read source tables with their declared schemas.

Given an explicit schema, Spark fills missing columns with nulls, which the report would turn
into plausible-looking defaults. Every table is therefore validated first, and a failed read
raises an error that names the table instead of being treated as an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadline.functions.sql import midnight
from leadline.operators.concurrency import run_concurrently
from leadline.session import configure_existing_session
from leadline.sources.schemas import LOAD_TIME_COLUMNS, SCHEMAS, to_ddl


class SourceError(ValueError):
    """Raised when an input is missing, unreadable or does not match its declared schema or layout."""


class Tables:
    """Source tables by name, each lazily opened and validated once, on first access."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        configure_existing_session(spark)
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Tables:
        """Read tables from ``<folder>/<name>.parquet``, each a single file or a folder of files."""

        def open_table(name: str) -> DataFrame:
            path = f"{folder}/{name}.parquet"
            require_columns(name, spark.read.parquet(path), SCHEMAS[name])
            return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(path)

        return cls(spark, open_table)

    @classmethod
    def in_catalog(cls, spark: SparkSession, namespace: str) -> Tables:
        """Read tables registered as ``<namespace>.<name>`` in a metastore or a warehouse's JDBC catalog."""
        return cls(
            spark,
            lambda name: conform_to_schema(
                name, spark.read.table(f"{namespace}.{name}")
            ),
        )

    def replacing(self, **loaders: Callable[[], DataFrame]) -> Tables:
        """Return a copy that reads the named tables with the given loaders."""
        return Tables(
            self.spark,
            lambda name: loaders[name]() if name in loaders else self._open_table(name),
        )

    def as_of(self, day: date) -> Tables:
        """Return a point-in-time view as of the start of ``day``. Tables without a load time column are unfiltered."""

        def open_table(name: str) -> DataFrame:
            return (
                self[name].where(f"{LOAD_TIME_COLUMNS[name]} < {midnight(day)}")
                if name in LOAD_TIME_COLUMNS
                else self[name]
            )

        return Tables(self.spark, open_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            try:
                self._opened[name] = self._open_table(name)
            except (PySparkException, Py4JJavaError) as error:
                raise SourceError(
                    f"{name} cannot be read: {str(error).splitlines()[0]}"
                ) from error
        return self._opened[name]

    def require(self, *names: str) -> None:
        """Eagerly open the tables, raising one ``SourceError`` that lists every table that fails.

        They are opened concurrently, since loading a table from exported files takes many small jobs.
        """

        def try_open(name: str) -> SourceError | None:
            try:
                self[name]
            except SourceError as error:
                return error
            return None

        results = run_concurrently(
            self.spark, (partial(try_open, name) for name in dict.fromkeys(names))
        )
        if errors := [result for result in results if result]:
            raise SourceError("; ".join(map(str, errors))) from errors[0]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read and validate a single source table."""
    return Tables.in_folder(spark, folder)[name]


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the source table's schema."""
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {dtype}) AS {column}"
            for column, dtype in SCHEMAS[name].items()
        )
    )


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Select a source table's declared columns and cast them to their declared types."""
    require_columns(name, df, SCHEMAS[name])
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in SCHEMAS[name].items()
        )
    )


def require_columns(name: str, df: DataFrame, required: Iterable[str]) -> None:
    present = {column.lower() for column in df.columns}
    missing = [column for column in required if column not in present]
    if missing:
        raise SourceError(f"{name} lacks the column(s) {', '.join(missing)}")


def create_settings_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from configuration rows. Uses Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    struct_array = pa.array(list(rows), pa.struct(to_arrow_schema(struct_type)))
    return spark.createDataFrame(
        pa.table(struct_array.flatten(), struct_type.names), struct_type
    )


def collect_settings(name: str, df: DataFrame, max_rows: int) -> list:
    """Collect a configuration table to the driver, raising ``SourceError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise SourceError(
            f"{name} has more than {max_rows} rows, too many for configuration"
        )
    return rows
