"""The CSV dialect used by all exports: RFC 4180 quoting, with text preserved verbatim."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def csv_writer(df: DataFrame, header: bool = True) -> DataFrameWriter:
    """Return a CSV writer that quotes every field to preserve whitespace and line breaks."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS, header=header, quoteAll=True, lineSep="\n", emptyValue=""
    )


def csv_reader(
    spark: SparkSession, header: bool = True, line_sep: str = "\n"
) -> DataFrameReader:
    """Return a multiline CSV reader. Setting the line separator explicitly preserves line breaks within fields."""
    return spark.read.format("csv").options(
        **_CSV_OPTIONS, header=header, multiLine=True, lineSep=line_sep
    )
